"""Publishing a continuously updated aggregate as a changelog.

Batch forms: from the per-row running aggregate, each input row yields the
messages a streaming aggregate would have published for it -- a retraction
of the old value and an addition of the new (retract stream) or one keyed
message with the new value (upsert stream).  Folding the messages per key
gives the batch aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def retract_messages(
    rows: DataFrame, *, first: Column, changed: Column, value: str, keep: Sequence[str]
) -> DataFrame:
    """Explode rows into ``(is_add, ...)`` messages.

    ``first`` marks a key's first row (one add of ``value``); ``changed``
    marks a later row that changed the value by one step (a retraction of
    ``value - 1`` then an add of ``value``).  Other rows publish nothing.
    """
    keep = list(keep)
    add = F.struct(F.lit(True).alias("is_add"), F.col(value).alias(value))
    retract = F.struct(F.lit(False).alias("is_add"), (F.col(value) - 1).alias(value))
    msgs = (
        F.when(first, F.array(add))
        .when(changed, F.array(retract, add))
        .otherwise(F.array().cast("array<struct<is_add:boolean," + value + ":bigint>>"))
    )
    return rows.select(*keep, F.inline(msgs))


def upsert_messages(rows: DataFrame, *, first: Column, changed: Column) -> DataFrame:
    """Keep the rows that publish an upsert: a key's first row and every row
    that changed its value."""
    return rows.where(first | changed)


def _lowest_order():
    return [F.col("cnt").asc(), F.col("user").asc_nulls_first()]


def lowest_users(counts: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` groups with the lowest ``cnt``, ties by ``user`` (null first).

    ``limit`` after ``orderBy`` is a distributed top-k: each partition keeps
    its own ``n`` best and only those reach the final merge.
    """
    top = counts.orderBy(*_lowest_order()).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*_lowest_order())).alias("rank"), "user", "cnt")




def count_of_updates(running: DataFrame, key: str) -> DataFrame:
    """Count the running totals published per key.  A running aggregate
    publishes one update per input row, so this recovers the key's row count
    (for word occurrences: the batch word count)."""
    return running.groupBy(key).agg(F.count(F.lit(1)).alias("count"))
