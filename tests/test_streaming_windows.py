"""Native streaming windows and joins equal the batch jobs once the input is
closed by a far-future record (made up for the tests)."""

from pyspark.sql import functions as F

from rivulet.plans import event_time
from rivulet.session import scratch_path
from rivulet.streaming import windows as SW
from rivulet.streaming.runner import run_available, stream_folder

END = "2200-01-01 00:00:00"


def _stage(spark, tables, name, time_col, parts=2):
    root = scratch_path(spark, f"sw-{name}")
    df = spark.read.parquet(f"{tables}/{name}.parquet")
    ident = "order_id" if name == "order_stream" else "msg_id"
    n = df.count()
    for i in range(parts):
        last = i == parts - 1
        df.where((F.col(ident) >= i * n // parts) & ((F.col(ident) < (i + 1) * n // parts) | F.lit(last))).coalesce(1).write.parquet(
            f"{root}/p{i}"
        )
    end = df.limit(1).withColumn(ident, F.lit(-1).cast("long")).withColumn(time_col, F.lit(END)).withColumn(
        "user_id", F.lit("__end__")
    )
    if "product_id" in df.columns:
        end = end.withColumn("product_id", F.lit("__end__"))
    end.write.parquet(f"{root}/p{parts}")
    return f"{root}/p*", df.schema


def _run(spark, df):
    out = scratch_path(spark, "sw-out")
    run_available(df, checkpoint=f"{out}/_checkpoint", sink_format="parquet", path=f"{out}/data")
    return spark.read.parquet(f"{out}/data")


def _rows(df):
    return sorted((tuple((x is None, x) for x in r) for r in df.collect()))


def _same(a, b):
    cols = b.columns
    return _rows(a.select(*cols)) == _rows(b)


def test_tumble_hop_and_sessions_streams(spark, tables001):
    path, schema = _stage(spark, tables001, "browse_events", "event_time")
    tumble = _run(spark, SW.tumble_counts_stream(stream_folder(spark, path, schema, 1))).where("product_id <> '__end__'")
    assert _same(tumble, event_time.browse_tumble_counts(spark, tables001))
    hop = _run(spark, SW.hop_counts_stream(stream_folder(spark, path, schema, 1))).where("user_id <> '__end__'")
    assert _same(hop, event_time.browse_hop_counts(spark, tables001))
    sessions = _run(spark, SW.sessions_stream(stream_folder(spark, path, schema, 1))).where("user_id <> '__end__'")
    assert _same(sessions, event_time.browse_sessions(spark, tables001))


def test_distinct_products_stream(spark, tables001):
    path, schema = _stage(spark, tables001, "browse_events", "event_time")
    got = _run(spark, SW.distinct_products_stream(stream_folder(spark, path, schema, 1)))
    got = got.where(F.col("window_start") < F.lit("2100-01-01").cast("timestamp"))
    assert _same(got, event_time.window_distinct_products(spark, tables001))
