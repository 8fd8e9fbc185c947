"""Topic streams: decoding pair records and debouncing them by key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.records import parse_int_pair
from rivulet.streaming.keyed_state import debounce_stream
from rivulet.streaming.runner import run_available, stream_folder

PAIRS_TOPIC = "shop.pairs"


def pairs_debounced(records: DataFrame, *, hold_below: int = 5, delay_seconds: int = 5,
                    watermark_delay: str = "10 minutes") -> DataFrame:
    """'a,b' pair records keyed on b: b >= ``hold_below`` pass at once, the
    others are debounced for ``delay_seconds`` of broker time.  Copies (equal
    topic, partition and offset) are removed within the watermark."""
    r = records.where(F.col("topic") == PAIRS_TOPIC).withWatermark("timestamp", watermark_delay)
    r = r.dropDuplicatesWithinWatermark(["topic", "partition", "offset"])
    pairs = r.select("partition", "offset", "timestamp", parse_int_pair(F.col("value").cast("string")).alias("p"))
    pairs = pairs.where(F.col("p").isNotNull()).select("partition", "offset", "timestamp", "p.a", "p.b")
    out = debounce_stream(pairs, key="b", clock="timestamp", order=["timestamp", "partition", "offset"],
                          hold_below=hold_below, delay_seconds=delay_seconds, watermark_delay=None)
    return out.select("partition", "offset", "a", "b", "emit_ts", "delayed")


def run_pairs_debounce(spark: SparkSession, topic_dir: str, out: str, *, trigger_seconds: int | None = None,
                       max_files_per_trigger: int | None = None) -> None:
    """Read the topic export from its earliest record and write debounced
    pairs to ``out/data``.  With ``trigger_seconds`` the query runs live and
    checkpoints at that interval; without, it consumes what is available and
    stops.  A restart resumes from ``out/_checkpoint``."""
    schema = spark.read.parquet(topic_dir).schema
    stream = pairs_debounced(stream_folder(spark, topic_dir, schema, max_files_per_trigger))
    if trigger_seconds is None:
        run_available(stream, checkpoint=f"{out}/_checkpoint", sink_format="parquet", path=f"{out}/data")
        return
    (stream.writeStream.trigger(processingTime=f"{trigger_seconds} seconds")
     .option("checkpointLocation", f"{out}/_checkpoint").format("parquet").option("path", f"{out}/data").start())


def replay_topic_export(spark: SparkSession, topic_dir: str, out: str, *, start: str = "earliest",
                        max_files_per_trigger: int | None = None) -> None:
    """Land a topic export in Parquet, starting from its earliest retained
    record or from only the records that arrive after the first start.

    ``start`` is honoured only when ``out`` has no checkpoint yet: the first
    start records its start instant next to the checkpoint, and every later
    run resumes from the checkpoint with that same instant, so a restart never
    re-reads or skips records whatever ``start`` says then.
    """
    if start not in ("earliest", "latest"):
        raise ValueError("start must be 'earliest' or 'latest'")
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{out}/_start")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(marker):
        stream_start = spark.read.text(f"{out}/_start").first()[0]
    else:
        stream_start = "earliest" if start == "earliest" else spark.sql("SELECT CAST(current_timestamp() AS STRING)").first()[0]
        spark.createDataFrame([(stream_start,)], "value string").coalesce(1).write.text(f"{out}/_start")
    schema = spark.read.parquet(topic_dir).schema
    records = stream_folder(spark, topic_dir, schema, max_files_per_trigger)
    if stream_start != "earliest":
        records = records.where(F.col("timestamp") > F.lit(stream_start).cast("timestamp"))
    run_available(records, checkpoint=f"{out}/_checkpoint", sink_format="parquet", path=f"{out}/data")
