"""Keeping documents of a search index up to date.

Each micro-batch is turned into bulk lines with document ids, so a repeated batch
does no harm.  ``publish(lines, batch_id)`` takes them to the index: over HTTP
(``sinks.search_index.index_partitions``) or through files (``BulkFiles``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.sqltext import duck_local_ms
from rivulet.plans.enrichment import product_catalog_current
from rivulet.plans.publish import order_total_documents
from rivulet.session import scratch_path
from rivulet.sinks.files import latest_batch, write_batch_once
from rivulet.sinks.search_index import BulkFiles, bulk_lines, changed_lines
from rivulet.streaming.runner import run_available, stream_table

Publish = Callable[[DataFrame, int], None]


def order_totals_to_index(orders: DataFrame, *, index: str, publish: Publish, checkpoint: str) -> None:
    """Keep one index document per (user, currency) with order count and
    amount total, upserted by ``doc_id`` as orders arrive.

    The aggregate runs in update mode: each micro-batch carries the new totals of
    every changed key.  Orders are never taken back, so no document goes."""
    totals = order_total_documents(orders.dropDuplicates(["order_id"]))
    run_available(
        totals, checkpoint=checkpoint, output_mode="update",
        foreach_batch=lambda batch, batch_id: publish(bulk_lines(batch, index=index, id_col="doc_id"), batch_id),
    )


def orders_to_search_index_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of all order totals, after the stream's bulk requests."""
    out = scratch_path(spark, "order-totals")
    files = BulkFiles(f"{out}/bulk")
    orders = stream_table(spark, tables_dir, "order_stream")
    order_totals_to_index(orders, index="order_totals", publish=files.write, checkpoint=f"{out}/_checkpoint")
    return files.documents(spark, "doc_id string, user_id string, currency string, orders long, total_amount long")


ORDERS_TO_SEARCH_INDEX_UPSERT_SQL = """
SELECT user_id || '_' || coalesce(currency, 'n/a') AS doc_id, user_id, currency,
       count(*) AS orders, CAST(sum(amount) AS BIGINT) AS total_amount
FROM (SELECT DISTINCT order_id, user_id, currency, amount FROM order_stream)
GROUP BY user_id, currency
"""


def top_products_to_index(events: DataFrame, products: DataFrame, *, index: str, publish: Publish, out: str, ranks: int = 10) -> None:
    """Keep the ``ranks`` most viewed products of each category in an index, a
    document for each, and delete those of products that drop out.

    ``events`` is a stream with ``msg_id`` and ``product_id``; ``products`` gives
    the current ``product_id``, ``product_name`` and ``product_category``, and is
    read again for each micro-batch.  The ranking of the batch before is kept in
    ``out``; the difference between the two is what gets published.
    """
    views = events.where(F.col("product_id").isNotNull()).dropDuplicates(["msg_id"]).groupBy("product_id").agg(F.count("*").alias("views"))
    order = Window.partitionBy("product_category").orderBy(F.desc("views"), "product_id")

    def step(batch: DataFrame, batch_id: int) -> None:
        ranked = batch.join(products, "product_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= ranks)
        ranked = ranked.select("product_id", F.col("product_category").alias("category"), "rank", "product_name", "views")
        write_batch_once(ranked, f"{out}/ranking", batch_id)
        ranking = batch.sparkSession.read.schema(ranked.schema).parquet(f"{out}/ranking/batch={batch_id}")
        previous = latest_batch(batch.sparkSession, f"{out}/ranking", batch_id, ranked.schema)
        publish(changed_lines(previous, ranking, index=index, id_col="product_id"), batch_id)

    run_available(views, checkpoint=f"{out}/_checkpoint", output_mode="complete", foreach_batch=step)


def category_top_products_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index of each category's ten most viewed products after all events,
    as its bulk requests leave it."""
    out = scratch_path(spark, "top-products")
    files = BulkFiles(f"{out}/bulk")
    events = stream_table(spark, tables_dir, "browse_events").select("msg_id", "product_id")
    top_products_to_index(events, product_catalog_current(spark, tables_dir), index="top_products", publish=files.write, out=out)
    return files.documents(spark, "product_id string, category string, rank int, product_name string, views long")


CATEGORY_TOP_PRODUCTS_INDEX_SQL = f"""
WITH current AS (
  SELECT product_id, product_name, product_category FROM product_versions WHERE {duck_local_ms('updated_at')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY {duck_local_ms('updated_at')} DESC, msg_id DESC) = 1
), viewed AS (
  SELECT product_id, count(DISTINCT msg_id) AS views FROM browse_events GROUP BY product_id
)
SELECT product_id, product_category AS category,
       row_number() OVER (PARTITION BY product_category ORDER BY views DESC, product_id) AS rank, product_name, views
FROM current JOIN viewed USING (product_id) QUALIFY rank <= 10
"""
