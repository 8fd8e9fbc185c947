"""Publishing shop records to topics and a search index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.records import encode_csv_line, encode_json
from rivulet.functions.sqltext import duck_local_ms
from rivulet.functions.times import epoch_seconds_ms, local_text_timestamp
from rivulet.plans import inputs
from rivulet.session import scratch_path
from rivulet.sinks.search_index import doc_id
from rivulet.sinks.topics import Topic, event_time_header, topic_rows
from rivulet.sources.tables import read_table


def order_messages(orders: DataFrame) -> DataFrame:
    """Order records as compact JSON values, fields in producer order."""
    return orders.select(
        encode_json("rowtime", "amount", "currency", F.col("event_time").alias("eventTime")).alias("value")
    )


def file_topic(spark: SparkSession, name: str) -> Topic:
    """A topic of this run alone, kept in files."""
    return Topic(name, "parquet", scratch_path(spark, "topics"))


def orders_to_topic_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes each order as a JSON message; returns the topic's values."""
    topic = file_topic(spark, "orders")
    topic.write(order_messages(inputs.orders(spark, tables_dir)))
    return topic.read(spark).select("value")


def browse_messages(browse: DataFrame) -> DataFrame:
    """Browse events with a valid time as JSON values timestamped with their
    event time."""
    ts = local_text_timestamp("event_time")
    b = browse.withColumn("__ts", ts).where(F.col("__ts").isNotNull())
    value = encode_json(
        F.col("user_id").alias("userID"), F.col("event_time").alias("eventTime"),
        F.col("event_type").alias("eventType"), F.col("product_id").alias("productID"),
        F.col("product_price").alias("productPrice"), F.unix_millis("__ts").alias("eventTimeTimestamp"),
    )
    return b.select("msg_id", value.alias("value"), F.col("__ts").alias("record_ts"))


def browse_to_topic_with_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes each browse event under its id, with its event time in the
    headers; returns the topic's messages with that time."""
    topic = file_topic(spark, "browse")
    messages = browse_messages(inputs.browse_events(spark, tables_dir))
    topic.write(messages.select(*topic_rows(F.col("value"), F.col("msg_id"), F.col("record_ts"))))
    read = topic.read(spark, "value string, key string, headers array<struct<key: string, value: binary>>")
    return read.select(F.col("key").cast("long").alias("msg_id"), "value", event_time_header().alias("record_ts"))


def visits_to_topic_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes one unquoted ``user,url`` text message per visit row; returns
    the topic's values."""
    topic = file_topic(spark, "visits")
    topic.write(read_table(spark, tables_dir, "page_visits").select(encode_csv_line("user", "url").alias("value")))
    return topic.read(spark).select("value")


VISITS_TO_TOPIC_BATCH_SQL = """
SELECT coalesce("user", 'null') || ',' || coalesce(url, 'null') AS value FROM page_visits
"""


def order_documents(orders: DataFrame) -> DataFrame:
    """Index documents of orders with a valid rowtime; the action time is
    whole epoch seconds times 1000."""
    ts = local_text_timestamp("rowtime")
    o = orders.withColumn("__ts", ts).where(F.col("__ts").isNotNull())
    return o.select("order_id", "rowtime", "amount", "currency", epoch_seconds_ms("__ts").alias("user_action_time"))


def orders_to_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_documents(inputs.orders(spark, tables_dir))


ORDERS_TO_SEARCH_INDEX_SQL = f"""
SELECT order_id, rowtime, amount, currency, ms // 1000 * 1000 AS user_action_time
FROM (SELECT DISTINCT order_id, rowtime, amount, currency, {duck_local_ms('rowtime')} AS ms FROM order_stream)
WHERE ms IS NOT NULL
"""


def order_total_documents(orders: DataFrame) -> DataFrame:
    """One document per (user, currency) with order count and amount total,
    id ``user_currency`` (``n/a`` for a null currency)."""
    g = orders.groupBy("user_id", "currency").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col("amount").cast("long")).alias("total_amount")
    )
    return g.select(doc_id(["user_id", "currency"]).alias("doc_id"), "user_id", "currency", "orders", "total_amount")
