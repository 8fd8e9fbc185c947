"""Scores of customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.sqltext import duck_local_ms
from rivulet.operators.asof import asof_join
from rivulet.operators.ranks import values_at
from rivulet.plans import inputs
from rivulet.session import scratch_path

SCORES = {"recency": "last_order_ms", "frequency": "orders", "monetary": "revenue"}
GRADES = 5


def customer_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How recently, how often and for how much each customer has ordered, each
    with a grade from 1 to 5: a fifth of the customers for each grade, and equal
    grades for equal values.  Amounts count at the rate valid at the order, and
    not at all without one."""
    orders = inputs.orders(spark, tables_dir, where=F.col("order_ms").isNotNull()).select("user_id", "currency", "amount", "order_ms")
    rated = asof_join(
        orders, inputs.valid_rates(spark, tables_dir), key="currency", fact_time="order_ms", version_time="rate_ms",
        version_order="rate_msg_id", payload=["rate"], outer=True,
    )
    path = scratch_path(spark, "customers")
    rated.groupBy("user_id").agg(
        F.max("order_ms").alias("last_order_ms"),
        F.count("*").alias("orders"),
        F.coalesce(F.sum(inputs.converted()), F.lit(0)).alias("revenue"),
    ).write.parquet(path)
    customers = spark.read.parquet(path)
    count = customers.count()
    ranks = [-(-grade * count // GRADES) for grade in range(1, GRADES)] if count else []
    limits = values_at(customers, dict.fromkeys(SCORES.values(), ranks))
    # a value above that of rank r has at least r smaller ones
    grades = [
        sum(((F.col(value) > limit).cast("int") for limit in limits[value]), F.lit(1)).alias(name) for name, value in SCORES.items()
    ]
    return customers.select("*", *grades)


CUSTOMER_RFM_SCORES_SQL = f"""
WITH o AS (
  SELECT DISTINCT order_id, user_id, currency, amount, {duck_local_ms('rowtime')} AS ms FROM order_stream
), r AS (
  SELECT DISTINCT msg_id, currency, rate, {duck_local_ms('rowtime')} AS ms FROM rate_updates
), rated AS (
  SELECT order_id, user_id, amount, o.ms, arg_max(struct_pack(x := rate), (r.ms, msg_id)).x AS rate
  FROM o LEFT JOIN r ON o.currency = r.currency AND r.ms <= o.ms WHERE o.ms IS NOT NULL GROUP BY ALL
), c AS (
  SELECT user_id, max(ms) AS last_order_ms, count(*) AS orders,
         CAST(coalesce(sum(CAST(amount AS BIGINT) * rate), 0) AS BIGINT) AS revenue
  FROM rated GROUP BY user_id
)
SELECT *,
  CAST(1 + 5 * (rank() OVER (ORDER BY last_order_ms) - 1) // count(*) OVER () AS INT) AS recency,
  CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INT) AS frequency,
  CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INT) AS monetary
FROM c
"""
