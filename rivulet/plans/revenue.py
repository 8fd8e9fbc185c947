"""Where revenue comes from: coupons, and the products looked at before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.sqltext import duck_local_ms
from rivulet.functions.times import ms_to_timestamp
from rivulet.operators.asof import HOUR_MS, asof_join
from rivulet.plans import inputs
from rivulet.sources.files import read_headerless_csv

#: Names of coupons in the order table, and whether they stand for one.
COUPON_LABELS = [("满减券", True), ("折扣券", True), ("新人券", True), ("运费券", True), ("无券", False)]


def coupon_use_from_csv(spark: SparkSession, path: str, labels: list[tuple[str, bool]] = COUPON_LABELS) -> DataFrame:
    """Orders and customers with and without coupon in each month, from a
    headerless CSV export of id, name and date.  ``with_coupon`` is null for
    names without a label.  A line that does not fit the types fails the job."""
    orders = read_headerless_csv(spark, path, "id INT, name STRING, time DATE")
    name = F.regexp_replace("name", r"(?U)^\s+|\s+$", "")  # any white space, the ideographic space too
    labelled = orders.withColumn("label", name).join(spark.createDataFrame(labels, "label string, with_coupon boolean"), "label", "left")
    month = F.trunc("time", "month").alias("month")
    return labelled.groupBy(month, "with_coupon").agg(F.count("*").alias("orders"), F.countDistinct("id").alias("customers"))


def category_revenue_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and converted revenue per local day, credited to the category of
    the product that the user last looked at in the four hours before."""
    orders = inputs.orders(spark, tables_dir, where=F.col("order_ms").isNotNull()).select("order_id", "user_id", "currency", "amount", "order_ms")
    usable = F.col("event_ms").isNotNull() & F.col("product_id").isNotNull()
    events = inputs.browse_events(spark, tables_dir, where=usable).select("user_id", "product_id", "event_ms", "msg_id")
    versions = inputs.product_versions(spark, tables_dir, where=F.col("version_ms").isNotNull() & F.col("product_id").isNotNull())
    looked = asof_join(
        orders, events, key="user_id", fact_time="order_ms", version_time="event_ms", version_order="msg_id",
        payload=["product_id", "event_ms"], outer=True,
    )
    recent = F.col("event_ms") >= F.col("order_ms") - 4 * HOUR_MS
    categorised = asof_join(
        looked.withColumn("product_id", F.when(recent, F.col("product_id"))), versions, key="product_id", fact_time="event_ms",
        version_time="version_ms", version_order="msg_id", payload=["product_category"], outer=True,
    )
    rated = asof_join(
        categorised, inputs.valid_rates(spark, tables_dir), key="currency", fact_time="order_ms", version_time="rate_ms",
        version_order="rate_msg_id", payload=["rate"], outer=True,
    )
    day = F.to_date(ms_to_timestamp(F.col("order_ms") + 8 * HOUR_MS)).alias("day")
    return rated.groupBy(day, F.col("product_category").alias("category")).agg(
        F.count("*").alias("orders"), F.sum(inputs.converted()).alias("revenue")
    )


CATEGORY_REVENUE_ATTRIBUTION_SQL = f"""
WITH o AS (
  SELECT DISTINCT order_id, user_id, currency, amount, {duck_local_ms('rowtime')} AS ms FROM order_stream
), e AS (
  SELECT DISTINCT msg_id, user_id, product_id, {duck_local_ms('event_time')} AS ms FROM browse_events
), v AS (
  SELECT DISTINCT msg_id, product_id, product_category, {duck_local_ms('updated_at')} AS ms FROM product_versions
), r AS (
  SELECT DISTINCT msg_id, currency, rate, {duck_local_ms('rowtime')} AS ms FROM rate_updates
), looked AS (
  SELECT order_id, arg_max(e, (e.ms, e.msg_id)) AS e
  FROM o JOIN e ON e.user_id = o.user_id AND e.ms BETWEEN o.ms - 14400000 AND o.ms WHERE product_id IS NOT NULL GROUP BY order_id
), categorised AS (
  SELECT order_id, arg_max(v, (v.ms, v.msg_id)).product_category AS category
  FROM looked JOIN v ON v.product_id = e.product_id AND v.ms <= e.ms GROUP BY order_id
), rated AS (
  SELECT order_id, arg_max(r, (r.ms, r.msg_id)).rate AS rate FROM o JOIN r ON r.currency = o.currency AND r.ms <= o.ms GROUP BY order_id
)
SELECT CAST(make_timestamp((o.ms + 28800000) * 1000) AS DATE) AS day, category, count(*) AS orders,
       CAST(sum(CAST(amount AS BIGINT) * rate) AS BIGINT) AS revenue
FROM o LEFT JOIN categorised USING (order_id) LEFT JOIN rated USING (order_id) WHERE o.ms IS NOT NULL GROUP BY ALL
"""
