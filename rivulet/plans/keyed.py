"""Keyed number pairs: running state, count windows, debouncing, state
expiry and idle restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.records import parse_int_pair
from rivulet.operators import keyed as K
from rivulet.operators.dedup import drop_copies
from rivulet.operators.scan import Running, range_chunk, running_aggregates, time_chunk
from rivulet.plans import inputs
from rivulet.sources.tables import read_table

SEQ_CHUNK = 1 << 16
HOLD_BELOW = 5
HOLD_SECONDS = 5
TTL_SECONDS = 10
IDLE_SECONDS = 60
# per-user scans are cut into one-minute chunks of arrival time, so a user
# holding a tenth of all rows is still spread over many tasks
USER_CHUNK_SECONDS = 60


def _keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "keyed_values").select("seq", "k", "v", "arrival_ts")


def count_window_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, the integer mean of every two consecutive non-null values."""
    return K.count_window_average(_keyed(spark, tables_dir), key="k", order="seq", value="v", size=2).select(
        "k", "seq", "avg"
    )


COUNT_WINDOW_AVERAGE_SQL = """
WITH n AS (SELECT k, seq, v, row_number() OVER (PARTITION BY k ORDER BY seq) AS rn
           FROM keyed_values WHERE v IS NOT NULL),
g AS (SELECT k, (rn - 1) // 2 AS g, count(*) AS c, sum(v) AS s, max(seq) AS seq FROM n GROUP BY k, g)
SELECT k, seq, CAST(trunc(s / 2) AS BIGINT) AS avg FROM g WHERE c = 2
"""


def keyed_running_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running row count and sum of values per key, for every non-null row."""
    d = _keyed(spark, tables_dir).where(F.col("v").isNotNull())
    out = running_aggregates(
        d, keys=["k"], order=["seq"], chunk=range_chunk("seq", SEQ_CHUNK),
        aggs=[Running("cnt", "count", F.lit(1)), Running("total", "sum", F.col("v"))],
    )
    return out.select("seq", "k", F.col("cnt").cast("long").alias("cnt"), "total")


KEYED_RUNNING_STATE_SQL = """
SELECT seq, k, count(*) OVER w AS cnt, CAST(sum(v) OVER w AS BIGINT) AS total
FROM keyed_values WHERE v IS NOT NULL
WINDOW w AS (PARTITION BY k ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def keyed_delayed_emit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed on the value: values >= 5 pass at once; smaller ones are held
    5 seconds of arrival time and only the last per value is emitted."""
    d = _keyed(spark, tables_dir).where(F.col("v").isNotNull())
    out = K.debounce(
        d, key="v", order=["seq"], clock="arrival_ts", hold=F.col("v") < HOLD_BELOW,
        delay_seconds=HOLD_SECONDS, chunk_width=SEQ_CHUNK,
    )
    return out.select("seq", "k", "v", "emit_ts", "delayed")


KEYED_DELAYED_EMIT_SQL = """
WITH d AS (SELECT seq, k, v, arrival_ts FROM keyed_values WHERE v IS NOT NULL),
h AS (SELECT *, lead(arrival_ts) OVER (PARTITION BY v ORDER BY seq) AS nxt FROM d WHERE v < 5)
SELECT seq, k, v, arrival_ts AS emit_ts, false AS delayed FROM d WHERE v >= 5
UNION ALL
SELECT seq, k, v, arrival_ts + INTERVAL 5 SECOND, true FROM h
WHERE nxt IS NULL OR nxt >= arrival_ts + INTERVAL 5 SECOND
"""


PAIRS_TOPIC = "shop.pairs"

PAIRS_TOPIC_DELAYED_EMIT_SQL = """
WITH t AS (SELECT DISTINCT "partition", "offset", "timestamp", CAST(value AS VARCHAR) AS s
           FROM topic_messages WHERE topic = 'shop.pairs' AND value IS NOT NULL),
p AS (SELECT "partition", "offset", "timestamp",
             try_cast(regexp_extract(s, '^(-?[0-9]+),(-?[0-9]+)$', 1) AS BIGINT) AS a,
             try_cast(regexp_extract(s, '^(-?[0-9]+),(-?[0-9]+)$', 2) AS BIGINT) AS b
      FROM t WHERE regexp_full_match(s, '-?[0-9]+,-?[0-9]+')),
q AS (SELECT * FROM p WHERE a IS NOT NULL AND b IS NOT NULL),
h AS (SELECT *, lead("timestamp") OVER (PARTITION BY b ORDER BY "timestamp", "partition", "offset") AS nxt
      FROM q WHERE b < 5)
SELECT "partition", "offset", a, b, "timestamp" AS emit_ts, false AS delayed FROM q WHERE b >= 5
UNION ALL
SELECT "partition", "offset", a, b, "timestamp" + INTERVAL 5 SECOND, true FROM h
WHERE nxt IS NULL OR nxt >= "timestamp" + INTERVAL 5 SECOND
"""


def pairs_topic_delayed_emit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'a,b' pairs from a topic, keyed on b: b >= 5 pass at once, smaller
    ones are debounced for 5 seconds of broker time."""
    t = read_table(spark, tables_dir, "topic_messages").where(F.col("topic") == PAIRS_TOPIC)
    t = drop_copies(t, ["topic", "partition", "offset"])
    pairs = t.select("partition", "offset", "timestamp", parse_int_pair(F.col("value").cast("string")).alias("p"))
    pairs = pairs.where(F.col("p").isNotNull()).select("partition", "offset", "timestamp", "p.a", "p.b")
    out = K.debounce(
        pairs, key="b", order=["timestamp", "partition", "offset"], clock="timestamp",
        hold=F.col("b") < HOLD_BELOW, delay_seconds=HOLD_SECONDS, chunk_width=3600 * 1_000_000,
    )
    return out.select("partition", "offset", "a", "b", "emit_ts", "delayed")


def state_ttl_last_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, the previous value if written less than 10 seconds earlier."""
    out = K.ttl_previous_value(_keyed(spark, tables_dir), key="k", order="seq", clock="arrival_ts", value="v", ttl_seconds=TTL_SECONDS)
    return out.select("seq", "k", "v", "prev_v")


STATE_TTL_LAST_VALUE_SQL = """
SELECT seq, k, v,
       CASE WHEN arrival_ts < lag(arrival_ts) OVER w + INTERVAL 10 SECOND THEN lag(v) OVER w END AS prev_v
FROM keyed_values WINDOW w AS (PARTITION BY k ORDER BY seq)
"""


def idle_key_restart_sum(spark: SparkSession, tables_dir: str, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Per-key running sum that starts over after the key idled > 1 minute."""
    out = K.idle_restart_running_sum(
        _keyed(spark, tables_dir), key="k", order="seq", clock="arrival_ts", value="v", idle_seconds=idle_seconds
    )
    return out.select("seq", "k", F.col("run_cnt").cast("long").alias("run_cnt"), "run_total")


IDLE_KEY_RESTART_SUM_SQL = """
WITH d AS (SELECT seq, k, v, arrival_ts,
                  CASE WHEN lag(arrival_ts) OVER (PARTITION BY k ORDER BY seq) IS NULL
                         OR arrival_ts > lag(arrival_ts) OVER (PARTITION BY k ORDER BY seq) + INTERVAL 1 MINUTE
                       THEN 1 ELSE 0 END AS restart
           FROM keyed_values WHERE v IS NOT NULL),
r AS (SELECT *, sum(restart) OVER (PARTITION BY k ORDER BY seq) AS run FROM d)
SELECT seq, k, count(*) OVER w AS run_cnt, CAST(sum(v) OVER w AS BIGINT) AS run_total
FROM r WINDOW w AS (PARTITION BY k, run ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def browse_running_price_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each browse event with its user's running total of prices in arrival
    order (0 while all prices are null)."""
    b = inputs.browse_events(spark, tables_dir).select("msg_id", "user_id", "arrival_ts", "product_price")
    out = running_aggregates(
        b, keys=["user_id"], order=["arrival_ts", "msg_id"], chunk=time_chunk("arrival_ts", USER_CHUNK_SECONDS),
        aggs=[Running("running_total", "sum", F.col("product_price").cast("long"))],
    )
    return out.select("msg_id", "user_id", F.coalesce("running_total", F.lit(0)).cast("long").alias("running_total"))


BROWSE_RUNNING_PRICE_SUM_SQL = """
WITH b AS (SELECT DISTINCT msg_id, user_id, arrival_ts, product_price FROM browse_events)
SELECT msg_id, user_id,
       CAST(coalesce(sum(product_price) OVER (PARTITION BY user_id ORDER BY arrival_ts, msg_id
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS BIGINT)
         AS running_total
FROM b
"""
