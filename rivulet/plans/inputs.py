"""Decoded views of the shop's topic tables, shared by the jobs.

Each view turns local time text into epoch milliseconds (null when the text
is not a valid time) and removes redelivered copies.  A job's row filter is
applied *before* copy removal -- copies are identical, so this is the same
result with less data shuffled -- and only the columns a job uses are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.times import local_text_ms
from rivulet.operators.dedup import drop_copies
from rivulet.session import limit_task_size
from rivulet.sources.tables import read_table


def _decoded(spark, tables_dir, name, time_text, time_ms, identity, where, copies):
    limit_task_size(spark)
    df = read_table(spark, tables_dir, name).withColumn(time_ms, local_text_ms(time_text))
    if where is not None:
        df = df.where(where)
    # copies are few: looking for them before the shuffle, too, would only sort each task's part of the file
    return df if copies else drop_copies(df.repartition(*identity), identity)


def browse_events(spark: SparkSession, tables_dir: str, where: Column | None = None, copies: bool = False) -> DataFrame:
    """browse_events plus ``event_ms``, one row per msg_id (``copies=True``
    keeps redelivered copies, for uses that do not count rows)."""
    return _decoded(spark, tables_dir, "browse_events", "event_time", "event_ms", ["msg_id"], where, copies)


def product_versions(spark: SparkSession, tables_dir: str, where: Column | None = None, copies: bool = False) -> DataFrame:
    """product_versions plus ``version_ms``, one row per msg_id."""
    return _decoded(spark, tables_dir, "product_versions", "updated_at", "version_ms", ["msg_id"], where, copies)


def rate_updates(spark: SparkSession, tables_dir: str, where: Column | None = None, copies: bool = False) -> DataFrame:
    """rate_updates plus ``rate_ms``, one row per msg_id."""
    return _decoded(spark, tables_dir, "rate_updates", "rowtime", "rate_ms", ["msg_id"], where, copies)


def valid_rates(spark: SparkSession, tables_dir: str, *more: str) -> DataFrame:
    """Rate versions with a valid time and a currency: ``currency``, ``rate``,
    ``rate_ms``, ``rate_msg_id`` and the columns ``more``."""
    valid = F.col("rate_ms").isNotNull() & F.col("currency").isNotNull()
    rates = rate_updates(spark, tables_dir, where=valid)
    return rates.select("currency", "rate", "rate_ms", F.col("msg_id").alias("rate_msg_id"), *more)


def orders(spark: SparkSession, tables_dir: str, where: Column | None = None, copies: bool = False) -> DataFrame:
    """order_stream plus ``order_ms``, one row per order_id."""
    return _decoded(spark, tables_dir, "order_stream", "rowtime", "order_ms", ["order_id"], where, copies)


def converted(amount: str = "amount", rate: str = "rate"):
    """amount times rate as a 64-bit integer; null if either is null."""
    return (F.col(amount).cast("long") * F.col(rate).cast("long")).alias("converted")
