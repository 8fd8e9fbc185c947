"""Landing the order topic in a partitioned warehouse table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.asof import asof_join
from rivulet.plans import inputs
from rivulet.plans.topics import decode_orders_quarantine, order_stream_records
from rivulet.session import scratch_path
from rivulet.sinks.tables import append_batch_once
from rivulet.streaming.landing import land_records


def stream_orders_to_table(records: DataFrame, rates: DataFrame, table: str, out: str) -> None:
    """Appends a stream of order records to ``table``, which is partitioned by
    the local day ``dt``, each amount converted at the rate valid at its time.

    Orders without a rate are kept, with null.  Records that cannot be decoded or
    have no valid time go to ``out/rejected``.  ``out`` also holds the progress:
    another run with it continues there, and leaves every record once.
    """
    writer = out.rstrip("/").rsplit("/", 1)[-1]

    def append(batch: DataFrame, batch_id: int) -> None:
        rated = asof_join(
            batch, rates, key="currency", fact_time="event_ms", version_time="rate_ms", version_order="rate_msg_id",
            payload=["rate"], outer=True,
        )
        day = F.translate(F.substring("rowtime", 1, 10), "-", "").alias("dt")
        rows = rated.select("partition", "offset", "rowtime", "amount", "currency", "rate", inputs.converted(), day)
        append_batch_once(rows, table, "dt", batch_id, writer)

    land_records(decode_orders_quarantine(records), out, append)
    records.sparkSession.catalog.refreshTable(table)  # micro-batches have a session of their own


def create_orders_table(spark: SparkSession, table: str) -> None:
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (partition INT, offset BIGINT, rowtime STRING, amount INT, currency STRING, "
        "rate INT, converted BIGINT, dt STRING) USING parquet PARTITIONED BY (dt)"
    )


def order_topic_to_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse table that the order topic leaves, in a database of this
    run alone."""
    database = f"warehouse_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch_path(spark, database)}'")
    table = f"{database}.orders"
    create_orders_table(spark, table)
    records, rates = order_stream_records(spark, tables_dir), inputs.valid_rates(spark, tables_dir)
    stream_orders_to_table(records, rates, table, scratch_path(spark, "orders-to-warehouse"))
    return spark.table(table).select("dt", "partition", "offset", "rowtime", "amount", "currency", "rate", "converted")
