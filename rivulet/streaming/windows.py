"""Native Structured Streaming forms of the event-time jobs.

Each stream declares its watermark on the event time; windowed aggregates run
in append mode, so a window's row is published once, when the watermark
passes its end, and late rows are dropped by Spark itself.  Stream-stream
joins carry a time condition, so Spark evicts join state older than the
interval plus the watermark delay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.times import local_text_ms


def timed(stream: DataFrame, text_col: str, ms_col: str, ts_col: str, delay: str) -> DataFrame:
    """Decode local time text, drop rows without a valid time, and declare the
    watermark on the resulting timestamp."""
    s = stream.withColumn(ms_col, local_text_ms(text_col)).where(F.col(ms_col).isNotNull())
    return s.withColumn(ts_col, F.timestamp_millis(ms_col)).withWatermark(ts_col, delay)


def tumble_counts_stream(browse: DataFrame, delay: str = "6 hours") -> DataFrame:
    """Hourly events and distinct users per product, published per window.

    Distinct users per window use ``size(collect_set)``, as streaming
    aggregation has no exact ``count(DISTINCT)``; copies are removed within
    the watermark first."""
    b = timed(browse, "event_time", "event_ms", "event_ts", delay).where(F.col("product_id").isNotNull())
    b = b.dropDuplicatesWithinWatermark(["msg_id"])
    w = F.window("event_ts", "1 hour")
    return (
        b.groupBy(w.alias("w"), "product_id")
        .agg(F.count(F.lit(1)).alias("events"), F.size(F.collect_set("user_id")).cast("long").alias("users"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                F.window_time("w").alias("window_time"), "product_id", "events", "users")
    )


def hop_counts_stream(browse: DataFrame, delay: str = "6 hours") -> DataFrame:
    """Events per user in 1-hour windows sliding every 10 minutes."""
    b = timed(browse, "event_time", "event_ms", "event_ts", delay).dropDuplicatesWithinWatermark(["msg_id"])
    w = F.window("event_ts", "1 hour", "10 minutes")
    return b.groupBy(w.alias("w"), "user_id").agg(F.count(F.lit(1)).alias("events")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "user_id", "events"
    )


def sessions_stream(browse: DataFrame, gap: str = "30 minutes", delay: str = "6 hours") -> DataFrame:
    """Per-user sessions, each published once when the watermark passes its
    end (Spark merges sessions whose events are at most ``gap`` apart)."""
    b = timed(browse, "event_time", "event_ms", "event_ts", delay).dropDuplicatesWithinWatermark(["msg_id"])
    s = F.session_window("event_ts", gap)
    return b.groupBy(s.alias("s"), "user_id").agg(
        F.count(F.lit(1)).alias("events"), F.size(F.collect_set("product_id")).cast("long").alias("products")
    ).select("user_id", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "events", "products")


def interval_join_stream(orders: DataFrame, browse: DataFrame, delay: str = "6 hours") -> DataFrame:
    """Each order with the same user's browse events of the 4 hours up to it.
    The time bounds let Spark drop browse state older than 4 hours plus the
    watermark delay."""
    o = timed(orders, "rowtime", "order_ms", "order_ts", delay).dropDuplicatesWithinWatermark(["order_id"]).select(
        "order_id", "user_id", "order_ms", "order_ts"
    )
    b = timed(browse, "event_time", "browse_ms", "browse_ts", delay).dropDuplicatesWithinWatermark(["msg_id"]).select(
        "msg_id", F.col("user_id").alias("b_user"), "browse_ms", "browse_ts"
    )
    cond = (
        (F.col("user_id") == F.col("b_user"))
        & (F.col("browse_ts") >= F.col("order_ts") - F.expr("INTERVAL 4 HOURS"))
        & (F.col("browse_ts") <= F.col("order_ts"))
    )
    return o.join(b, cond, "inner").select("order_id", "msg_id", "user_id", "order_ms", "browse_ms")


def group_count_stream(visits: DataFrame) -> DataFrame:
    """Continuously updated count of non-null urls per user (update or
    complete output mode)."""
    return visits.groupBy("user").agg(F.count("url").alias("cnt"))


def distinct_products_stream(browse: DataFrame, delay: str = "6 hours") -> DataFrame:
    """Exact distinct products per hourly window; streaming aggregation has
    no ``count(DISTINCT)``, and ``size(collect_set)`` is exact."""
    b = timed(browse, "event_time", "event_ms", "event_ts", delay)
    w = F.window("event_ts", "1 hour")
    return b.groupBy(w.alias("w")).agg(F.size(F.collect_set("product_id")).cast("long").alias("products")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "products"
    )


def regular_join_stream(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Every order with every rate update of its currency, both streams kept
    without expiry (the state grows with both inputs; use it for bounded
    replays or small dimensions).  Copies are removed by identity first."""
    o = orders.dropDuplicates(["order_id"]).select("order_id", "currency", "amount")
    r = rates.dropDuplicates(["msg_id"]).select(F.col("msg_id").alias("rate_msg_id"), F.col("currency").alias("r_currency"), "rate")
    j = o.join(r, F.col("currency") == F.col("r_currency"), "inner")
    return j.select("order_id", "rate_msg_id", "currency", "amount", "rate",
                    (F.col("amount").cast("long") * F.col("rate").cast("long")).alias("converted"))
