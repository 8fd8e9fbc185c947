"""File sources and sinks: format-parameterized scans, Parquet overwrite
with a codec, SequenceFiles, primitive records and catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import scratch_path
from rivulet.sinks.sequence_files import read_long_text, write_long_text
from rivulet.sources.tables import read_table


def sequence_file_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """keyed_values as compressed SequenceFiles (seq -> decimal text of v),
    read back."""
    out = scratch_path(spark, "keyed-seqfile")
    kv = read_table(spark, tables_dir, "keyed_values").select("seq", F.col("v").cast("string").alias("v"))
    write_long_text(kv, out, key="seq", value="v", codec="deflate")
    return read_long_text(spark, out)


SEQUENCE_FILE_ROUNDTRIP_SQL = "SELECT seq AS key, coalesce(CAST(v AS VARCHAR), '') AS value FROM keyed_values"


def find_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Scan ``database.table`` after finding it through the catalog's
    listings; fails when either is missing."""
    dbs = {d.name for d in spark.catalog.listDatabases()}
    if database not in dbs:
        raise RuntimeError(f"database {database} not found in the catalog")
    tables = {t.name for t in spark.catalog.listTables(database)}
    if table not in tables or not spark.catalog.tableExists(f"{database}.{table}"):
        raise RuntimeError(f"table {database}.{table} not found in the catalog")
    return spark.table(f"{database}.{table}")


VISITS_DECLARED_SCHEMA = "user STRING, url STRING"


def query_parquet_with_sql(spark: SparkSession, path: str, schema_ddl: str, view: str, sql: str) -> DataFrame:
    """Scan Parquet with a caller-declared schema (only the declared columns
    are read), register it as a view and run ``sql`` over it."""
    spark.read.schema(schema_ddl).parquet(path).createOrReplaceTempView(view)
    return spark.sql(sql)


def visits_parquet_sql_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """page_visits read with the declared schema (user, url) and queried
    through a view with SQL."""
    return query_parquet_with_sql(
        spark, f"{tables_dir.rstrip('/')}/page_visits.parquet", VISITS_DECLARED_SCHEMA, "visits",
        "SELECT user, url FROM visits",
    )


VISITS_PARQUET_SQL_PROJECTION_SQL = 'SELECT "user", url FROM page_visits'
