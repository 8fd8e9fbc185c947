"""Streaming word counts over text lines.

Lines are replayed as a bounded stream; each word occurrence gets its word's
running count, and the results land in files that become visible only when a
micro-batch commits.

Two ways to keep the per-word count across micro-batches:

* ``running_word_counts_stream``: a keyed state processor (one Python call
  per word per batch), for low-latency streams;
* ``running_counts_per_batch``: inside ``foreachBatch``, the batch's own
  running counts come from the chunked scan and are offset by the word
  totals of all earlier batches, kept as a table written per batch id.  All
  of it runs in the JVM, so it is the one to use for large vocabularies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import explode_words, words
from rivulet.operators.scan import Running, range_chunk, running_aggregates
from rivulet.session import scratch_path
from rivulet.sinks.files import latest_batch, numbered_files, write_batch_once, write_named_parts
from rivulet.streaming.keyed_state import running_count
from rivulet.streaming.runner import run_available, stream_folder, stream_table

#: UTF-8 bytes of text that one task sorts and writes; in memory, short lines take ten times that.
WRITER_BYTES = 2**25
HOUR_BUCKET_FORMAT = "yyyy-MM-dd--HH"


def running_word_counts_stream(lines: DataFrame, lower: bool) -> DataFrame:
    """(line_id, pos, word, count, written_at) for every word occurrence."""
    occ = explode_words(lines, "line", ["line_id", "written_at"], lower=lower)
    return running_count(occ, key="word", order=["line_id", "pos"], count_col="count")


def run_word_count_parquet(spark: SparkSession, lines_dir: str, out: str, max_files_per_trigger: int | None = None) -> None:
    """Case-sensitive running counts to Parquet, one folder per hour bucket of
    the line's write time; resumable from ``out/_checkpoint``."""
    schema = spark.read.parquet(lines_dir).schema
    counts = running_word_counts_stream(stream_folder(spark, lines_dir, schema, max_files_per_trigger), lower=False)
    bucketed = counts.withColumn("bucket", F.date_format("written_at", HOUR_BUCKET_FORMAT)).select(
        "line_id", "pos", "word", "count", "bucket"
    )
    run_available(bucketed, checkpoint=f"{out}/_checkpoint", sink_format="parquet", path=f"{out}/data",
                  partition_by=["bucket"])


def run_word_count_text_rolling(
    lines: DataFrame, out: str, *, prefix: str = "wordcount", suffix: str = ".txt", max_bytes: int = 2**30
) -> None:
    """Running counts of lower-cased words as text lines ``(word,count)``, in
    files ``out/files/batch=<id>/<prefix>-<id>-<n><suffix>``; resumable.

    ``lines`` is a stream with line_id and line.  Files roll with every
    micro-batch, so the trigger interval bounds their age, and before they exceed
    ``max_bytes``.  Many tasks write at once, each its own file of up to
    ``WRITER_BYTES``.  ``out/data`` tells which word of which line each text line
    counts.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = running_counts_per_batch(explode_words(batch, "line", ["line_id"], lower=True), f"{out}/totals", batch_id)
        text = F.format_string("(%s,%d)", F.col("word"), F.col("count")).alias("line")
        write_batch_once(counts.select("line_id", "pos", text), f"{out}/data", batch_id)
        written = spark.read.schema("line_id long, pos int, line string").parquet(f"{out}/data/batch={batch_id}")
        numbered = numbered_files(written.withColumnRenamed("line", "value"), ["line_id", "pos"], range_chunk("line_id", 4096), min(max_bytes, WRITER_BYTES))
        write_named_parts(numbered, f"{out}/files", batch_id, prefix=prefix, suffix=suffix)

    run_available(lines.select("line_id", "line"), checkpoint=f"{out}/_checkpoint", foreach_batch=write)


def word_count_stream_text_rolling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text lines that the stream writes for all lines, with their places."""
    out = scratch_path(spark, "word-lines")
    run_word_count_text_rolling(stream_table(spark, tables_dir, "text_lines"), out)
    return spark.read.parquet(f"{out}/data").drop("batch")


def run_length_histogram(spark: SparkSession, lines_dir: str, out: str, max_files_per_trigger: int | None = None,
                         on_change: Callable[[DataFrame, DataFrame, int], None] | None = None) -> None:
    """Continuous two-level aggregate of text lengths.

    The inner aggregate (lines and latest write time per length and tag) is a
    streaming aggregation in update mode.  Its table is small -- one row per
    distinct length -- so each micro-batch merges the changed inner rows into
    the previous inner snapshot and recomputes the outer table (lengths per
    line count and tag) in full; rows whose group vanished disappear.  Both
    snapshots are written per batch id (``out/inner``, ``out/outer``), so a
    replayed batch changes nothing.  ``on_change(previous_outer, outer,
    batch_id)`` can publish the difference, e.g. as a keyed upsert with
    deletes to a database.
    """
    schema = spark.read.parquet(lines_dir).schema
    lines = stream_folder(spark, lines_dir, schema, max_files_per_trigger)
    inner = lines.groupBy(
        F.char_length("line").alias("len"), F.when(F.col("line_id") > 0, F.lit(1)).otherwise(F.lit(0)).alias("tag")
    ).agg(F.count(F.lit(1)).alias("cnt"), F.max("written_at").alias("ts"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        prev_inner = latest_batch(spark, f"{out}/inner", batch_id, batch.schema)
        keys = [F.col("p.len").eqNullSafe(F.col("b.len")), F.col("p.tag") == F.col("b.tag")]
        kept = prev_inner.alias("p").join(batch.alias("b"), keys, "left_anti")
        current = kept.unionByName(batch)
        outer = current.groupBy("cnt", F.col("tag").alias("c_tag")).agg(
            F.count("len").alias("lencnt"), F.max("ts").alias("ts")
        ).select("cnt", "lencnt", F.col("c_tag").cast("int").alias("c_tag"), "ts")
        if on_change is not None:
            prev_outer = latest_batch(spark, f"{out}/outer", batch_id, outer.schema)
            on_change(prev_outer, outer, batch_id)
        write_batch_once(current, f"{out}/inner", batch_id)
        write_batch_once(outer, f"{out}/outer", batch_id)

    run_available(inner, checkpoint=f"{out}/_checkpoint", output_mode="update", foreach_batch=merge)


def run_word_count_upserts(spark: SparkSession, lines_dir: str, checkpoint: str,
                           write: Callable[[DataFrame, int], None], max_files_per_trigger: int | None = None) -> None:
    """Case-sensitive word counts as a streaming aggregation in update mode:
    each micro-batch hands ``write`` the new absolute count of every changed
    word (e.g. ``sinks.jdbc.upsert_batch`` keyed by word), so replaying a
    batch leaves the target unchanged."""
    schema = spark.read.parquet(lines_dir).schema
    lines = stream_folder(spark, lines_dir, schema, max_files_per_trigger)
    counts = lines.select(F.explode(words(F.col("line"))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count")
    )
    run_available(counts, checkpoint=checkpoint, output_mode="update", foreach_batch=write)


def run_word_running_totals(spark: SparkSession, lines_dir: str, checkpoint: str,
                            write: Callable[[DataFrame, int], None], max_files_per_trigger: int | None = None) -> None:
    """Every intermediate running total (word, n) of lower-cased words; each
    micro-batch's rows go to ``write`` (e.g. ``sinks.jdbc.insert_batch``,
    which replaces a replayed batch's rows)."""
    schema = spark.read.parquet(lines_dir).schema
    counts = running_word_counts_stream(stream_folder(spark, lines_dir, schema, max_files_per_trigger), lower=True)
    run_available(counts.select("word", "count"), checkpoint=checkpoint, foreach_batch=write)



LINE_CHUNK = 1 << 14


def running_counts_per_batch(occurrences: DataFrame, totals_root: str, batch_id: int, *, key: str = "word",
                             order: tuple[str, str] = ("line_id", "pos"), chunk: int = LINE_CHUNK) -> DataFrame:
    """One micro-batch of occurrences with their key's running count.

    The earlier batches' totals per key are read from
    ``totals_root/batch=<latest before batch_id>``; this batch's totals are
    merged in and written as ``totals_root/batch=<batch_id>`` (once, so a
    replayed batch sees the same earlier totals and yields the same rows).
    """
    spark = occurrences.sparkSession
    totals_schema = f"{key} STRING, total BIGINT"
    prev = latest_batch(spark, totals_root, batch_id, spark.createDataFrame([], totals_schema).schema)
    local = running_aggregates(
        occurrences, keys=[key], order=list(order), chunk=range_chunk(order[0], chunk),
        aggs=[Running("__local", "count", F.lit(1))],
    )
    out = local.join(prev, key, "left").withColumn(
        "count", (F.coalesce(F.col("total"), F.lit(0)) + F.col("__local")).cast("long")
    ).drop("__local", "total")
    batch_totals = occurrences.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    merged = prev.join(batch_totals, key, "full_outer").select(
        key, (F.coalesce(F.col("total"), F.lit(0)) + F.coalesce(F.col("n"), F.lit(0))).cast("long").alias("total")
    )
    write_batch_once(merged, totals_root, batch_id)
    return out


def run_word_count_parquet_batched(spark: SparkSession, lines_dir: str, out: str,
                                   max_files_per_trigger: int | None = None, lower: bool = False) -> None:
    """Running word counts to Parquet in ``out/data/batch=<id>/bucket=<hour>``
    with the per-batch method (see the module docs)."""
    schema = spark.read.parquet(lines_dir).schema
    lines = stream_folder(spark, lines_dir, schema, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        occ = explode_words(batch, "line", ["line_id", "written_at"], lower=lower).persist()
        try:
            counted = running_counts_per_batch(occ, f"{out}/_totals", batch_id)
            rows = counted.withColumn("bucket", F.date_format("written_at", HOUR_BUCKET_FORMAT)).select(
                "line_id", "pos", "word", "count", "bucket"
            )
            write_batch_once(rows, f"{out}/data", batch_id, partition_by=["bucket"])
        finally:
            occ.unpersist()

    run_available(lines, checkpoint=f"{out}/_checkpoint", foreach_batch=write)
