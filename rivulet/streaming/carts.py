"""Reminders about products that were put in the cart and left there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.records import encode_json
from rivulet.functions.sqltext import duck_local_ms
from rivulet.functions.times import local_text_ms
from rivulet.session import scratch_path
from rivulet.sinks.topics import Topic, topic_rows
from rivulet.streaming.browse import SIX_HOURS_MS
from rivulet.streaming.runner import stream_table
from rivulet.streaming.waiting import WaitingStream, due

FOUR_HOURS_MS = 4 * 3_600_000
REMINDER = "msg_id long, user_id string, product_id string, cart_ms long, due_ms long"


def remind_of_carts(events: DataFrame, topic: Topic, out: str, wait_ms: int = FOUR_HOURS_MS, delay_ms: int = SIX_HOURS_MS) -> WaitingStream:
    """Publishes a reminder for each product that a user put in the cart without
    putting it there again or buying it within ``wait_ms``.

    ``events`` is a stream of browse events.  That nothing followed is certain
    once the watermark has passed the end of the wait; until then the events of
    the last wait are kept.
    """
    kind = F.lower(F.trim("event_type"))
    time = local_text_ms("event_time")
    rows = events.where(kind.isin("cart", "buy")).select(
        F.lit("event").alias("input"), time.alias("ms"), "msg_id", "user_id", "product_id", (kind == "cart").alias("is_cart"),
        F.when(time.isNull() | F.col("product_id").isNull(), F.to_json(F.struct("*"))).alias("record"),
    )

    def left_alone(rows: DataFrame, after: int | None, upto: int | None) -> DataFrame:
        # one user's events of one product: few, even for the busiest user
        following = F.lead("ms").over(Window.partitionBy("user_id", "product_id").orderBy("ms", "msg_id"))
        end = F.col("ms") + wait_ms
        carts = rows.withColumn("next", following).where(F.col("is_cart") & (F.col("next").isNull() | (F.col("next") >= end)))
        return carts.where(due(end, after, upto)).select("msg_id", "user_id", "product_id", F.col("ms").alias("cart_ms"), end.alias("due_ms"))

    def recent(rows: DataFrame, watermark: int | None) -> DataFrame:
        return rows.where(due(F.col("ms") + wait_ms, watermark, None))

    def publish(reminders: DataFrame, batch_id: int) -> None:
        topic.write(reminders.select(*topic_rows(encode_json(*reminders.columns), F.col("msg_id"))), batch_id)

    stream = WaitingStream(out, delay_ms, ["event"], ["event"], left_alone, recent, publish)
    stream.run(rows)
    return stream


def abandoned_carts_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reminders in the topic after all browse events."""
    out = scratch_path(spark, "abandoned-carts")
    topic = Topic("reminders", "json", f"{out}/topics")
    remind_of_carts(stream_table(spark, tables_dir, "browse_events"), topic, f"{out}/stream").end(spark)
    return topic.read(spark).select(F.from_json("value", REMINDER).alias("r")).select("r.*")


ABANDONED_CARTS_TO_TOPIC_SQL = f"""
WITH e AS (
  SELECT DISTINCT msg_id, user_id, product_id, lower(trim(event_type)) AS kind, {duck_local_ms('event_time')} AS ms
  FROM browse_events WHERE product_id IS NOT NULL
)
SELECT msg_id, user_id, product_id, ms AS cart_ms, ms + {FOUR_HOURS_MS} AS due_ms
FROM e AS cart
WHERE kind = 'cart' AND ms IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM e WHERE e.kind IN ('cart', 'buy') AND e.user_id = cart.user_id AND e.product_id = cart.product_id
  AND e.ms < cart.ms + {FOUR_HOURS_MS} AND (e.ms > cart.ms OR (e.ms = cart.ms AND e.msg_id > cart.msg_id))
)
"""
