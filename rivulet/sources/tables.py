"""Loading the shop's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan ``<tables_dir>/<name>.parquet``.

    Column pruning and filter pushdown reach the scan through Catalyst, so
    callers select only what they need and never pass a schema here.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
