"""Event time on the browse topic: watermark audits, time windows, sessions
and late-data accounting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.sqltext import duck_local_ms
from rivulet.functions.times import local_text_ms
from rivulet.operators.windows import ascending_violations, gap_sessions, late_window_drop, watermark_audit
from rivulet.plans import inputs

ARRIVAL_ORDER = ["arrival_ts", "msg_id"]
DISORDER_DELAY_MS = 5_000
MARKER_EVENT_TYPE = "buy"
SESSION_GAP_MS = 30 * 60_000
LATE_DELAY_MS = 60_000


def _timed_browse(spark: SparkSession, tables_dir: str, copies: bool = False) -> DataFrame:
    """Browse events with a valid event time (``copies=True`` skips copy
    removal, for distinct counts that copies cannot change)."""
    return inputs.browse_events(spark, tables_dir, where=F.col("event_ms").isNotNull(), copies=copies)


_DUCK_TIMED_BROWSE = f"""
SELECT * FROM (
  SELECT DISTINCT msg_id, kafka_partition, arrival_ts, user_id, event_type, product_id,
         {duck_local_ms('event_time')} AS event_ms
  FROM browse_events) WHERE event_ms IS NOT NULL
"""


def event_time_disorder_audit(spark: SparkSession, tables_dir: str, delay_ms: int = DISORDER_DELAY_MS) -> DataFrame:
    """Bounded-disorder watermark per topic partition; flag events behind it."""
    b = _timed_browse(spark, tables_dir).select("msg_id", "kafka_partition", "arrival_ts", "event_ms")
    out = watermark_audit(
        b, partition_keys=["kafka_partition"], order=ARRIVAL_ORDER, arrival="arrival_ts",
        event_ms="event_ms", delay_ms=delay_ms,
    )
    return out.select("msg_id", "kafka_partition", "event_ms", "watermark_ms", "late")


EVENT_TIME_DISORDER_AUDIT_SQL = f"""
WITH w AS (
  SELECT msg_id, kafka_partition, event_ms,
         max(event_ms) OVER (PARTITION BY kafka_partition ORDER BY arrival_ts, msg_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS watermark_ms
  FROM ({_DUCK_TIMED_BROWSE}))
SELECT msg_id, kafka_partition, event_ms, watermark_ms, coalesce(event_ms <= watermark_ms, false) AS late FROM w
"""


def ascending_time_check(spark: SparkSession, tables_dir: str, fail: bool = False) -> DataFrame:
    """Events whose time is below the largest earlier one of their partition;
    ``fail=True`` stops the job at the first such event."""
    b = _timed_browse(spark, tables_dir).select("msg_id", "kafka_partition", "arrival_ts", "event_ms")
    out = ascending_violations(
        b, partition_keys=["kafka_partition"], order=ARRIVAL_ORDER, arrival="arrival_ts", event_ms="event_ms",
        fail=fail,
    )
    return out.select("msg_id", "kafka_partition", "event_ms", "max_before_ms")


ASCENDING_TIME_CHECK_SQL = f"""
SELECT * FROM (
  SELECT msg_id, kafka_partition, event_ms,
         max(event_ms) OVER (PARTITION BY kafka_partition ORDER BY arrival_ts, msg_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before_ms
  FROM ({_DUCK_TIMED_BROWSE}))
WHERE event_ms < max_before_ms
"""


def punctuated_watermark_audit(spark: SparkSession, tables_dir: str, marker_type: str = MARKER_EVENT_TYPE) -> DataFrame:
    """Watermark advanced only by marker records; flag events behind it."""
    b = _timed_browse(spark, tables_dir).select("msg_id", "kafka_partition", "arrival_ts", "event_type", "event_ms")
    out = watermark_audit(
        b, partition_keys=["kafka_partition"], order=ARRIVAL_ORDER, arrival="arrival_ts",
        event_ms="event_ms", marker=F.col("event_type") == F.lit(marker_type),
    )
    return out.select("msg_id", "kafka_partition", "event_ms", "watermark_ms", "late")


PUNCTUATED_WATERMARK_AUDIT_SQL = f"""
WITH w AS (
  SELECT msg_id, kafka_partition, event_ms,
         max(CASE WHEN event_type = 'buy' THEN event_ms END)
           OVER (PARTITION BY kafka_partition ORDER BY arrival_ts, msg_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_ms
  FROM ({_DUCK_TIMED_BROWSE}))
SELECT msg_id, kafka_partition, event_ms, watermark_ms, coalesce(event_ms <= watermark_ms, false) AS late FROM w
"""


def wall_clock_late_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The arrival clock as watermark: an event is late when its time has
    already passed on arrival."""
    b = _timed_browse(spark, tables_dir)
    arrival_ms = F.unix_millis("arrival_ts")
    return b.select(
        "msg_id", "event_ms", arrival_ms.alias("arrival_ms"),
        (arrival_ms - F.col("event_ms")).alias("lag_ms"),
        (F.col("event_ms") < arrival_ms).alias("late"),
    )


WALL_CLOCK_LATE_FLAGS_SQL = f"""
SELECT msg_id, event_ms, epoch_us(arrival_ts) // 1000 AS arrival_ms, epoch_us(arrival_ts) // 1000 - event_ms AS lag_ms,
       event_ms < epoch_us(arrival_ts) // 1000 AS late
FROM ({_DUCK_TIMED_BROWSE})
"""


def arrival_time_tumble_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Browse events per event type in one-minute windows of arrival time."""
    b = inputs.browse_events(spark, tables_dir)
    w = F.window("arrival_ts", "1 minute")
    return (
        b.groupBy(w.alias("w"), "event_type")
        .agg(F.count(F.lit(1)).alias("events"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "event_type", "events")
    )


ARRIVAL_TIME_TUMBLE_COUNTS_SQL = """
WITH b AS (SELECT DISTINCT msg_id, arrival_ts, event_type FROM browse_events)
SELECT make_timestamp((epoch_us(arrival_ts) // 60000000) * 60000000) AS window_start,
       make_timestamp((epoch_us(arrival_ts) // 60000000) * 60000000 + 60000000) AS window_end,
       event_type, count(*) AS events
FROM b GROUP BY 1, 2, 3
"""


def browse_tumble_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and distinct users per product in hourly event-time windows."""
    b = _timed_browse(spark, tables_dir).where(F.col("product_id").isNotNull())
    w = F.window(F.timestamp_millis("event_ms"), "1 hour")
    return (
        b.groupBy(w.alias("w"), "product_id")
        .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users"))
        .select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
            F.window_time("w").alias("window_time"), "product_id", "events", "users",
        )
    )


BROWSE_TUMBLE_COUNTS_SQL = f"""
SELECT make_timestamp((event_ms // 3600000) * 3600000 * 1000) AS window_start,
       make_timestamp((event_ms // 3600000) * 3600000 * 1000 + 3600000000) AS window_end,
       make_timestamp((event_ms // 3600000) * 3600000 * 1000 + 3600000000 - 1) AS window_time,
       product_id, count(*) AS events, count(DISTINCT user_id) AS users
FROM ({_DUCK_TIMED_BROWSE}) WHERE product_id IS NOT NULL GROUP BY 1, 2, 3, 4
"""


def browse_hop_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per user in one-hour windows sliding every ten minutes."""
    b = _timed_browse(spark, tables_dir)
    w = F.window(F.timestamp_millis("event_ms"), "1 hour", "10 minutes")
    return (
        b.groupBy(w.alias("w"), "user_id")
        .agg(F.count(F.lit(1)).alias("events"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "user_id", "events")
    )


BROWSE_HOP_COUNTS_SQL = f"""
WITH e AS (SELECT user_id, (event_ms // 600000) * 600000 - k * 600000 AS start_ms
           FROM ({_DUCK_TIMED_BROWSE}), range(6) t(k))
SELECT make_timestamp(start_ms * 1000) AS window_start, make_timestamp((start_ms + 3600000) * 1000) AS window_end,
       user_id, count(*) AS events
FROM e GROUP BY start_ms, user_id
"""


def browse_sessions(spark: SparkSession, tables_dir: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Per-user sessions of browse events separated by more than ``gap_ms``."""
    b = _timed_browse(spark, tables_dir).select("msg_id", "user_id", "product_id", "event_ms")
    labelled = gap_sessions(b, key="user_id", time_ms="event_ms", tiebreak="msg_id", gap_ms=gap_ms)
    return (
        labelled.groupBy("user_id", "session_start_ms")
        .agg(
            F.max("event_ms").alias("last_ms"),
            F.count(F.lit(1)).alias("events"),
            F.countDistinct("product_id").alias("products"),
        )
        .select(
            "user_id",
            F.timestamp_millis("session_start_ms").alias("session_start"),
            F.timestamp_millis(F.col("last_ms") + F.lit(gap_ms)).alias("session_end"),
            "events", "products",
        )
    )


BROWSE_SESSIONS_SQL = f"""
WITH b AS ({_DUCK_TIMED_BROWSE}),
g AS (SELECT *, CASE WHEN lag(event_ms) OVER (PARTITION BY user_id ORDER BY event_ms, msg_id) IS NULL
                       OR event_ms - lag(event_ms) OVER (PARTITION BY user_id ORDER BY event_ms, msg_id) > 1800000
                     THEN 1 ELSE 0 END AS new_s FROM b),
s AS (SELECT *, sum(new_s) OVER (PARTITION BY user_id ORDER BY event_ms, msg_id) AS sid FROM g)
SELECT user_id, make_timestamp(min(event_ms) * 1000) AS session_start,
       make_timestamp((max(event_ms) + 1800000) * 1000) AS session_end,
       count(*) AS events, count(DISTINCT product_id) AS products
FROM s GROUP BY user_id, sid
"""


def late_drop_window_counts(spark: SparkSession, tables_dir: str, delay_ms: int = LATE_DELAY_MS) -> DataFrame:
    """Hourly counts per event type that lose rows arriving after their
    window closed under a ``delay_ms`` watermark."""
    b = _timed_browse(spark, tables_dir).select("msg_id", "arrival_ts", "event_type", "event_ms")
    hour = 3_600_000
    flagged = late_window_drop(b, order=ARRIVAL_ORDER, event_ms="event_ms", window_ms=hour, delay_ms=delay_ms)
    return (
        flagged.where(~F.col("lost"))
        .groupBy("window_start_ms", "event_type")
        .agg(F.count(F.lit(1)).alias("events"))
        .select(
            F.timestamp_millis("window_start_ms").alias("window_start"),
            F.timestamp_millis(F.col("window_start_ms") + F.lit(hour)).alias("window_end"),
            "event_type", "events",
        )
    )


LATE_DROP_WINDOW_COUNTS_SQL = f"""
WITH w AS (
  SELECT event_type, (event_ms // 3600000) * 3600000 AS ws,
         max(event_ms) OVER (ORDER BY arrival_ts, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60000 AS wm
  FROM ({_DUCK_TIMED_BROWSE}))
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3600000) * 1000) AS window_end,
       event_type, count(*) AS events
FROM w WHERE NOT coalesce(ws + 3600000 <= wm, false) GROUP BY ws, event_type
"""


def window_distinct_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct products per hourly event-time window."""
    b = _timed_browse(spark, tables_dir, copies=True)
    w = F.window(F.timestamp_millis("event_ms"), "1 hour")
    return (
        b.groupBy(w.alias("w"))
        .agg(F.countDistinct("product_id").alias("products"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "products")
    )


WINDOW_DISTINCT_PRODUCTS_SQL = f"""
SELECT make_timestamp((event_ms // 3600000) * 3600000 * 1000) AS window_start,
       make_timestamp((event_ms // 3600000) * 3600000 * 1000 + 3600000000) AS window_end,
       count(DISTINCT product_id) AS products
FROM ({_DUCK_TIMED_BROWSE}) GROUP BY 1, 2
"""


def window_distinct_users_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per hourly window.

    Sketches merge map-side, so a window's state is a few KB however many
    users it holds.  ``rsd`` 1% keeps estimates well inside a 5% bound.
    """
    b = _timed_browse(spark, tables_dir, copies=True)
    w = F.window(F.timestamp_millis("event_ms"), "1 hour")
    return (
        b.groupBy(w.alias("w"))
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users_est"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "users_est")
    )


#: The last millisecond that a timestamp of microseconds can hold.
LAST_MS = (2**63 - 1) // 1000


def browse_epoch_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time from the epoch-ms field, else from the local text (a valid
    time, or epoch-ms digits)."""
    b = inputs.browse_events(spark, tables_dir)
    text_ms = local_text_ms("event_time")
    digits_ms = F.when(F.col("event_time").rlike(r"^\d+\z"), F.expr("try_cast(event_time AS BIGINT)"))
    digits_ms = F.when(digits_ms <= LAST_MS, digits_ms)
    from_ms = F.col("event_time_ms") != 0
    ms = F.when(from_ms, F.col("event_time_ms")).when(text_ms.isNotNull(), text_ms).otherwise(digits_ms)
    source = (
        F.when(from_ms, F.lit("ms"))
        .when(text_ms.isNotNull(), F.lit("text"))
        .when(digits_ms.isNotNull(), F.lit("digits"))
    )
    return b.select("msg_id", F.timestamp_millis(ms).alias("event_ts"), source.alias("source"))


BROWSE_EPOCH_EVENT_TIME_SQL = f"""
WITH b AS (SELECT DISTINCT msg_id, event_time, event_time_ms, {duck_local_ms('event_time')} AS text_ms,
                  CASE WHEN regexp_full_match(event_time, '\\d+') THEN try_cast(event_time AS BIGINT) END AS digits_ms
           FROM browse_events)
SELECT msg_id,
       make_timestamp(CASE WHEN event_time_ms <> 0 THEN event_time_ms WHEN text_ms IS NOT NULL THEN text_ms
                      ELSE digits_ms END * 1000) AS event_ts,
       CASE WHEN event_time_ms <> 0 THEN 'ms' WHEN text_ms IS NOT NULL THEN 'text'
            WHEN digits_ms IS NOT NULL THEN 'digits' END AS source
FROM b
"""
