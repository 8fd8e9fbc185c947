"""Skew-safe running aggregates per key.

A running total "per key in arrival order" is naturally a window partitioned
by the key, but then one hot key (a bot user, a popular word, one topic
partition) lands in a single task.  Here every key's rows are cut into
*chunks* -- consecutive ranges of the ordering, e.g. ``seq div 65536`` or one
minute of arrival time -- and the aggregate is computed in two steps:

1. the small table of chunk totals: a partial-aggregated ``groupBy`` on
   ``(key, chunk)``, then, per key, the aggregate of all *earlier* chunks
   (a window over one row per chunk);
2. one running window partitioned by ``(key, chunk)`` over the chunk's rows,
   preceded by a *carry* row holding that earlier-chunks aggregate, so a hot
   key is spread over as many tasks as it has chunks.

The big input is shuffled once, on ``(key, chunk)``.  The result equals the
plain per-key window for the supported kinds because each of them is
associative.  Nulls in key columns form their own group, as in ``GROUP BY``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("sum", "count", "max", "min", "last")


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` over ``expr``, published as ``name``.

    ``sum`` ignores nulls and is null until a non-null value appears;
    ``count`` counts non-null values; ``max``/``min`` ignore nulls;
    ``last`` is the latest non-null value in the ordering.
    """

    name: str
    kind: str
    expr: Column
    exclusive: bool = False  # over the rows strictly before, not including, each row

    def __post_init__(self) -> None:
        if self.kind not in KINDS:
            raise ValueError(f"unknown running aggregate kind {self.kind!r}")


def _chunk_total(kind: str, expr: Column, order_struct: Column) -> Column:
    if kind == "sum":
        return F.sum(expr)
    if kind == "count":
        return F.count(expr)
    if kind == "max":
        return F.max(expr)
    if kind == "min":
        return F.min(expr)
    # latest non-null value of the chunk
    return F.max_by(expr, F.when(expr.isNotNull(), order_struct))


def _carry(kind: str, c: Column, w) -> Column:
    if kind in ("sum", "count"):
        return F.sum(c).over(w)
    if kind == "max":
        return F.max(c).over(w)
    if kind == "min":
        return F.min(c).over(w)
    return F.last(c, ignorenulls=True).over(w)


def _running(kind: str, c: Column, w) -> Column:
    if kind in ("sum", "count"):
        return F.sum(c).over(w)
    if kind == "max":
        return F.max(c).over(w)
    if kind == "min":
        return F.min(c).over(w)
    return F.last(c, ignorenulls=True).over(w)


def running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    aggs: Sequence[Running],
) -> DataFrame:
    """Add inclusive running aggregates per ``keys`` in ``order``.

    ``order`` must be a total order of each key's rows (add a unique column as
    the last tie-breaker).  ``chunk`` must be an integer expression that never
    decreases along ``order``; it bounds how many of one key's rows a single
    task sorts.  The output has the input's columns plus one per aggregate.

    Plan: the big input is shuffled once, on ``(keys, chunk)``.  Each chunk
    receives one extra *carry* row (the aggregate of all earlier chunks of its
    key, computed from the small table of chunk totals) that sorts before the
    chunk's rows, so a single running window yields the global result.
    """
    keys = list(keys)
    order = list(order)
    ck, side = "__chunk", "__side"
    tmp = [f"__agg{i}" for i in range(len(aggs))]
    d = df.withColumn(ck, chunk).withColumn(side, F.lit(1))
    for t, a in zip(tmp, aggs):
        value = F.when(a.expr.isNotNull(), F.lit(1)).otherwise(F.lit(0)) if a.kind == "count" else a.expr
        d = d.withColumn(t, value)

    order_struct = F.struct(*[F.col(o) for o in order])
    totals = d.groupBy(*keys, ck).agg(
        *[
            (F.sum(F.col(t)) if a.kind == "count" else _chunk_total(a.kind, F.col(t), order_struct)).alias(t)
            for t, a in zip(tmp, aggs)
        ]
    )
    w_prev = Window.partitionBy(*keys).orderBy(ck).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *keys,
        ck,
        F.lit(0).alias(side),
        *[_carry(a.kind, F.col(t), w_prev).alias(t) for t, a in zip(tmp, aggs)],
    )
    u = d.unionByName(carry, allowMissingColumns=True)
    w = Window.partitionBy(*keys, ck).orderBy(F.col(side), *[F.col(o) for o in order])
    w_incl = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_excl = w.rowsBetween(Window.unboundedPreceding, -1)
    out = u.select(
        *[F.col(c) for c in d.columns if c not in tmp],
        *[
            _running(a.kind, F.col(t), w_excl if a.exclusive else w_incl).alias(a.name)
            for t, a in zip(tmp, aggs)
        ],
    )
    return out.where(F.col(side) == 1).drop(ck, side)


def range_chunk(order_value: Column | str, width: int) -> Column:
    """Chunk of a numeric ordering column: ``floor(value / width)``."""
    c = F.col(order_value) if isinstance(order_value, str) else order_value
    return F.floor(c / F.lit(width)).cast("long")


def time_chunk(ts: Column | str, width_seconds: int) -> Column:
    """Chunk of a timestamp ordering column: whole ``width_seconds`` periods."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(width_seconds * 1_000_000)).cast("long")
