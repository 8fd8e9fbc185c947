"""The history of each product's versions, as a table that later changelog
records are merged into."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.sqltext import duck_local_ms
from rivulet.functions.times import local_text_timestamp
from rivulet.session import scratch_path
from rivulet.sinks.tables import replace_partitions
from rivulet.streaming.runner import run_available, stream_table

VERSION = ["product_id", "product_name", "product_category", "valid_from", "msg_id"]
PARTS = 64


def create_history(spark: SparkSession, table: str) -> None:
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (product_id STRING, product_name STRING, product_category STRING, "
        "valid_from TIMESTAMP, valid_to TIMESTAMP, msg_id BIGINT, part INT) USING parquet PARTITIONED BY (part)"
    )


def merge_versions(changes: DataFrame, table: str) -> None:
    """Brings changelog records into the history ``table``.

    A version is valid until the next one of its product, whenever they arrive:
    a late one splits the period that it falls into.  Of versions with one time
    that with the greatest ``msg_id`` counts.  Merging records again changes
    nothing.  Products are dealt to parts by hash, and only parts with changed
    products are written anew.
    """
    part = F.pmod(F.hash("product_id"), F.lit(PARTS))
    new = changes.withColumn("valid_from", local_text_timestamp("updated_at")).where("valid_from IS NOT NULL")
    new = new.select(*VERSION, part.alias("part"))
    touched = [r.part for r in new.select("part").distinct().collect()]  # at most one row for each part
    if not touched:
        return
    old = changes.sparkSession.table(table).where(F.col("part").isin(touched)).select(*VERSION, "part")
    rest = F.struct("msg_id", "product_name", "product_category")
    versions = old.unionByName(new).groupBy("part", "product_id", "valid_from").agg(F.max(rest).alias("v"))
    following = F.lead("valid_from").over(Window.partitionBy("part", "product_id").orderBy("valid_from"))
    periods = versions.select("product_id", "v.product_name", "v.product_category", "valid_from", following.alias("valid_to"), "v.msg_id", "part")
    replace_partitions(periods, table, "part")


def product_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From when until when each version of a product was valid, in a table
    that the changelog is streamed into."""
    name = f"history_{uuid.uuid4().hex[:12]}"
    out = scratch_path(spark, name)
    spark.sql(f"CREATE DATABASE {name} LOCATION '{out}/database'")
    create_history(spark, f"{name}.products")
    run_available(
        stream_table(spark, tables_dir, "product_versions"), checkpoint=f"{out}/_checkpoint",
        foreach_batch=lambda batch, _: merge_versions(batch, f"{name}.products"),
    )
    return spark.table(f"{name}.products").drop("part")


PRODUCT_VERSION_HISTORY_SQL = f"""
WITH v AS (
  SELECT product_id, product_name, product_category, make_timestamp({duck_local_ms('updated_at')} * 1000) AS valid_from, msg_id
  FROM product_versions WHERE {duck_local_ms('updated_at')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, valid_from ORDER BY msg_id DESC) = 1
)
SELECT *, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to FROM v
"""
