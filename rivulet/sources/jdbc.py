"""Reading database tables over JDBC.

Reads are typed by the caller (``customSchema``), fetched in round trips of
``fetch_size`` rows, and -- for large tables -- split into parallel ranges of
a numeric column.  Spark's range split keeps rows with a null split value and
values outside the bounds in the first and last ranges, so the bounds only
shape the ranges and never filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_FETCH_SIZE = 5000


def read_query(
    spark: SparkSession,
    url: str,
    query: str,
    *,
    schema_ddl: str | None = None,
    fetch_size: int = DEFAULT_FETCH_SIZE,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """The typed result of ``query`` on the database at ``url``."""
    r = spark.read.format("jdbc").option("url", url).option("query", query).option("fetchsize", fetch_size)
    if schema_ddl:
        r = r.option("customSchema", schema_ddl)
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    return r.load()


def read_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    column: str,
    lower: int,
    upper: int,
    ranges: int,
    fetch_size: int = DEFAULT_FETCH_SIZE,
    schema_ddl: str | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Scan ``table`` in ``ranges`` parallel range queries on ``column``;
    every row is returned exactly once whatever the bounds."""
    r = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", column)
        .option("lowerBound", lower)
        .option("upperBound", upper)
        .option("numPartitions", ranges)
        .option("fetchsize", fetch_size)
    )
    if schema_ddl:
        r = r.option("customSchema", schema_ddl)
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    return r.load()
