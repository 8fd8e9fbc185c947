"""An archive of browse events, with a partition for each hour of arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sinks.files import time_bucket
from rivulet.sinks.tables import append_batch_once
from rivulet.streaming.runner import run_available


def create_archive(spark: SparkSession, table: str) -> None:
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (msg_id BIGINT, kafka_partition INT, arrival_ts TIMESTAMP, user_id STRING, "
        "event_time STRING, event_type STRING, product_id STRING, product_price INT, event_time_ms BIGINT, bucket STRING) "
        "USING parquet PARTITIONED BY (bucket)"
    )


def archive_events(events: DataFrame, table: str, out: str) -> None:
    """Appends a stream of browse events, as they are, to the archive ``table``.

    ``bucket`` is the hour of arrival in the shop's time (+08:00), such as
    2026-03-02--07, for a session in UTC.  ``out`` holds the progress: another run
    with it continues there.  Every micro-batch adds a file or more to each of its
    hours, so compact the table between runs (``sinks.tables.compact_partitions``).
    """
    spark = events.sparkSession
    columns = spark.table(table).columns
    writer = out.rstrip("/").rsplit("/", 1)[-1]
    bucketed = events.withColumn("bucket", time_bucket(F.col("arrival_ts") + F.expr("INTERVAL 8 HOURS"))).select(columns)
    run_available(
        bucketed, checkpoint=f"{out}/_checkpoint",
        foreach_batch=lambda batch, batch_id: append_batch_once(batch, table, "bucket", batch_id, writer),
    )
    spark.catalog.refreshTable(table)  # micro-batches have a session of their own
