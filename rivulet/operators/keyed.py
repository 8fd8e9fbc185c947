"""Per-key state machines in batch form.

Streaming jobs keep one value per key and update it row by row.  Each state
machine here is rewritten as running aggregates over the key's rows in
arrival order (``rivulet.operators.scan``), so the batch result equals what
the streaming processor emits, without a per-key Python loop or a per-key
sort in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.scan import Running, range_chunk, running_aggregates


def count_window_average(df: DataFrame, *, key: str, order: str, value: str, size: int = 2, chunk: int = 1 << 16) -> DataFrame:
    """Per key, the integer mean (truncated toward zero) of each ``size``
    consecutive non-null values; an incomplete last group emits nothing.
    ``order`` must be a unique BIGINT ordering column.  Returns key, the
    ordering value of each group's last row, and ``avg``."""
    d = df.where(F.col(value).isNotNull())
    numbered = running_aggregates(
        d, keys=[key], order=[order], chunk=range_chunk(order, chunk), aggs=[Running("__rn", "count", F.lit(1))]
    )
    groups = numbered.groupBy(key, F.floor((F.col("__rn") - 1) / F.lit(size)).alias("__g")).agg(
        F.count(F.lit(1)).alias("__n"), F.sum(value).alias("__s"), F.max(order).alias(order)
    )
    return groups.where(F.col("__n") == size).select(key, order, F.expr(f"__s div {size}").alias("avg"))


def debounce(
    df: DataFrame,
    *,
    key: str,
    order: Sequence[str],
    clock: str,
    hold: Column,
    delay_seconds: int,
    chunk_width: int,
) -> DataFrame:
    """Pass some rows at once, hold the others and keep only the last per key.

    Rows where ``hold`` is false are emitted at once (``emit_ts`` = clock,
    ``delayed`` false).  A held row is emitted at ``clock + delay`` (delayed
    true) unless the key's next held row arrives strictly before that
    deadline.  ``order`` is a total order of numeric or timestamp columns
    (timestamps count in microseconds); the key's next row is found by a
    chunked scan in reverse order, chunks being ``chunk_width`` units of the
    first order column.
    """
    types = dict(df.dtypes)
    rev = []
    held = df.where(hold)
    for i, c in enumerate(order):
        num = F.unix_micros(F.col(c)) if types[c].startswith("timestamp") else F.col(c).cast("long")
        held = held.withColumn(f"__rev{i}", -num)
        rev.append(f"__rev{i}")
    nxt = running_aggregates(
        held,
        keys=[key],
        order=rev,
        chunk=range_chunk(rev[0], chunk_width),
        aggs=[Running("__next_clock", "last", F.col(clock), exclusive=True)],
    )
    deadline = F.col(clock) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(delay_seconds))
    emitted = nxt.where(F.col("__next_clock").isNull() | (F.col("__next_clock") >= deadline)).select(
        *df.columns, deadline.alias("emit_ts"), F.lit(True).alias("delayed")
    )
    passed = df.where(~hold).select(*df.columns, F.col(clock).alias("emit_ts"), F.lit(False).alias("delayed"))
    return passed.unionByName(emitted)


def ttl_previous_value(df: DataFrame, *, key: str, order: str, clock: str, value: str, ttl_seconds: int, chunk: int = 1 << 16) -> DataFrame:
    """Add ``prev_v``: the key's held value if written less than
    ``ttl_seconds`` before this row, else null.  Every row then writes its own
    value (a null clears the key)."""
    out = running_aggregates(
        df, keys=[key], order=[order], chunk=range_chunk(order, chunk),
        aggs=[Running("__prev", "last", F.struct(F.col(clock).alias("t"), F.col(value).alias("v")), exclusive=True)],
    )
    fresh = F.col(clock) < F.col("__prev.t") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(ttl_seconds))
    return out.withColumn("prev_v", F.when(fresh, F.col("__prev.v"))).drop("__prev")


def idle_restart_running_sum(df: DataFrame, *, key: str, order: str, clock: str, value: str, idle_seconds: int, chunk: int = 1 << 16) -> DataFrame:
    """Per-key running count and sum that start over after the key was idle
    for more than ``idle_seconds``.  Adds ``run_cnt`` and ``run_total``."""
    d = df.where(F.col(value).isNotNull())
    ch = range_chunk(order, chunk)
    step1 = running_aggregates(
        d, keys=[key], order=[order], chunk=ch,
        aggs=[
            Running("__prev_t", "last", F.col(clock), exclusive=True),
            Running("__c", "count", F.lit(1)),
            Running("__s", "sum", F.col(value)),
        ],
    )
    idle = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(idle_seconds))
    restart = F.col("__prev_t").isNull() | (F.col(clock) > F.col("__prev_t") + idle)
    base = F.when(restart, F.struct((F.col("__c") - 1).alias("c"), (F.col("__s") - F.col(value)).alias("s")))
    step2 = running_aggregates(step1, keys=[key], order=[order], chunk=ch, aggs=[Running("__base", "last", base)])
    return step2.select(
        *df.columns,
        (F.col("__c") - F.col("__base.c")).alias("run_cnt"),
        (F.col("__s") - F.col("__base.s")).alias("run_total"),
    )
