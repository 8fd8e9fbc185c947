"""Order totals as a series, and orders booked with an outdated rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.sqltext import duck_local_ms
from rivulet.functions.times import ms_to_timestamp
from rivulet.operators.asof import HOUR_MS, asof_join
from rivulet.operators.bitemporal import known_asof_join
from rivulet.plans import inputs
from rivulet.session import scratch_path


def late_rate_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that were converted with an outdated rate, because the right one
    arrived after them, and the correction to each."""
    valid = F.col("order_ms").isNotNull() & F.col("currency").isNotNull()
    arrival = F.unix_micros("arrival_ts") / 1000
    orders = inputs.orders(spark, tables_dir, where=valid).select("order_id", "currency", "amount", "order_ms", arrival.alias("arrival_ms"))
    rates = inputs.valid_rates(spark, tables_dir, arrival.alias("rate_arrival_ms"))
    versions = {"version_time": "rate_ms", "version_order": "rate_msg_id"}
    final = asof_join(
        orders, rates.withColumnRenamed("rate", "final_rate"), key="currency", fact_time="order_ms", **versions,
        payload=["final_rate", "rate_arrival_ms"],
    )
    # only where the right rate came too late can another one have been used
    path = scratch_path(spark, "overtaken-orders")
    final.where(F.col("rate_arrival_ms") > F.col("arrival_ms")).drop("rate_arrival_ms").write.parquet(path)
    overtaken = spark.read.parquet(path)
    booked = known_asof_join(
        overtaken, rates, key="currency", fact_id="order_id", fact_time="order_ms", fact_arrival="arrival_ms",
        version_arrival="rate_arrival_ms", **versions, payload=["rate"],
    ).select(F.col("fact_id").alias("order_id"), F.col("rate").alias("booked_rate"))
    differs = ~F.col("booked_rate").eqNullSafe(F.col("final_rate"))
    correction = F.col("amount").cast("long") * (F.col("final_rate").cast("long") - F.col("booked_rate"))
    return overtaken.join(booked, "order_id", "left").where(differs).select(
        "order_id", "currency", "amount", "booked_rate", "final_rate", correction.alias("correction")
    )


LATE_RATE_RESTATEMENT_SQL = f"""
WITH o AS (
  SELECT DISTINCT order_id, currency, amount, arrival_ts, {duck_local_ms('rowtime')} AS ms FROM order_stream
), r AS (
  SELECT DISTINCT msg_id, currency, rate, arrival_ts, {duck_local_ms('rowtime')} AS ms FROM rate_updates
), m AS (
  SELECT order_id, o.currency, amount,
         arg_max(struct_pack(x := rate), (r.ms, msg_id)).x AS final_rate,
         (arg_max(struct_pack(x := rate), (r.ms, msg_id)) FILTER (r.arrival_ts <= o.arrival_ts)).x AS booked_rate
  FROM o JOIN r ON o.currency = r.currency AND r.ms <= o.ms GROUP BY ALL
)
SELECT *, CAST(amount AS BIGINT) * (final_rate - booked_rate) AS correction
FROM m WHERE booked_rate IS DISTINCT FROM final_rate
"""


def currency_rolling_day_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and amount of each currency in every hour, and the amount of the
    last 24 hours.  The series has no gaps: each currency has a row for every
    hour between the first and the last order of any currency."""
    valid = F.col("order_ms").isNotNull() & F.col("currency").isNotNull()
    hour = F.floor(F.col("order_ms") / HOUR_MS).alias("hour")
    totals = (
        inputs.orders(spark, tables_dir, where=valid)
        .groupBy("currency", hour)
        .agg(F.count("*").alias("orders"), F.coalesce(F.sum(F.col("amount").cast("long")), F.lit(0)).alias("amount"))
    )
    # numbers stand for (currency, hour), so the series is made without a cross join
    of_raw = inputs.orders(spark, tables_dir, where=valid, copies=True)
    first, last = of_raw.agg(F.min(hour), F.max(hour)).first()
    currencies = of_raw.select("currency").distinct().withColumn("nr", F.row_number().over(Window.orderBy("currency")) - 1)
    hours = 0 if first is None else last - first + 1
    count = currencies.count()
    series = spark.range(count * hours).select(
        (F.col("id") % max(count, 1)).cast("int").alias("nr"), (F.floor(F.col("id") / max(count, 1)) + (first or 0)).alias("hour")
    )
    day = Window.partitionBy("currency").orderBy("hour").rowsBetween(-23, 0)
    filled = series.join(currencies, "nr").join(totals, ["currency", "hour"], "left").fillna(0, ["orders", "amount"])
    return filled.select(
        ms_to_timestamp(F.col("hour") * HOUR_MS).alias("hour_start"), "currency", "orders", "amount", F.sum("amount").over(day).alias("day_amount")
    )


CURRENCY_ROLLING_DAY_TOTALS_SQL = f"""
WITH o AS (
  SELECT DISTINCT order_id, currency, amount, {duck_local_ms('rowtime')} // 3600000 AS hour FROM order_stream
), kept AS (SELECT * FROM o WHERE hour IS NOT NULL AND currency IS NOT NULL),
series AS (
  SELECT currency, hour FROM (SELECT DISTINCT currency FROM kept),
  (SELECT unnest(generate_series(min(hour), max(hour))) AS hour FROM kept)
), t AS (
  SELECT s.currency, s.hour, count(order_id) AS orders, CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount
  FROM series s LEFT JOIN kept k ON k.currency = s.currency AND k.hour = s.hour GROUP BY ALL
)
SELECT make_timestamp(hour * 3600000000) AS hour_start, currency, orders, amount,
       CAST(sum(amount) OVER (PARTITION BY currency ORDER BY hour ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS BIGINT) AS day_amount
FROM t
"""
