"""Event-time operators: watermark audits, late-data rules and sessions.

Spark's own watermark is one rule (largest event time seen minus a delay) and
drives state eviction in streaming queries.  The audits here compute a
watermark *column* in batch so that other rules -- per source partition,
punctuated by marker records, the arrival clock -- can be checked and
flagged.  The audits are running aggregates in arrival order and use the
chunked scan of ``rivulet.operators.scan``, so a partition (or the whole
stream) is never sorted by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.scan import Running, range_chunk, running_aggregates, time_chunk

# One minute of arrival time per chunk: at a 100 TB scale a topic partition
# (or a hot key) holds a few hundred MB per minute, which one task sorts
# comfortably, while the table of chunk totals stays small.
DEFAULT_CHUNK_SECONDS = 60


def watermark_audit(
    df: DataFrame,
    *,
    partition_keys: Sequence[str],
    order: Sequence[str],
    arrival: str,
    event_ms: str,
    delay_ms: int = 0,
    marker: Column | None = None,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Add ``watermark_ms`` and ``late`` to each row.

    The watermark before a row is the largest event time among the earlier
    rows of its partition (only marker rows when ``marker`` is given) minus
    ``delay_ms``; null before any such row.  ``late`` is event time at or
    before the watermark (false when it is null).  ``order`` must start with
    the ``arrival`` timestamp column and be a total order.
    """
    value = F.col(event_ms) if marker is None else F.when(marker, F.col(event_ms))
    out = running_aggregates(
        df,
        keys=partition_keys,
        order=order,
        chunk=time_chunk(arrival, chunk_seconds),
        aggs=[Running("__max_before", "max", value, exclusive=True)],
    )
    wm = F.col("__max_before") - F.lit(delay_ms)
    return (
        out.withColumn("watermark_ms", wm)
        .withColumn("late", F.coalesce(F.col(event_ms) <= F.col("watermark_ms"), F.lit(False)))
        .drop("__max_before")
    )


def ascending_violations(
    df: DataFrame,
    *,
    partition_keys: Sequence[str],
    order: Sequence[str],
    arrival: str,
    event_ms: str,
    fail: bool = False,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Rows whose event time is below the largest earlier one of their
    partition, with ``max_before_ms``.  With ``fail=True`` the job raises an
    error at the first violation instead of returning rows."""
    out = running_aggregates(
        df,
        keys=partition_keys,
        order=order,
        chunk=time_chunk(arrival, chunk_seconds),
        aggs=[Running("max_before_ms", "max", F.col(event_ms), exclusive=True)],
    )
    bad = out.where(F.col(event_ms) < F.col("max_before_ms"))
    if fail:
        return bad.withColumn(
            "max_before_ms",
            F.raise_error(F.concat(F.lit("event time decreased at "), F.col(event_ms).cast("string"))).cast("long"),
        )
    return bad


def gap_sessions(
    df: DataFrame,
    *,
    key: str,
    time_ms: str,
    tiebreak: str,
    gap_ms: int,
    chunk_ms: int = 60_000,
) -> DataFrame:
    """Label each row with ``session_start_ms``: a key's rows sorted by time
    form one session while each next row is at most ``gap_ms`` after the
    previous one.

    Two chunked scans replace a per-key sort: the previous time (a running
    max), then the start of the current session (the latest start flag).
    """
    chunk = range_chunk(time_ms, chunk_ms)
    order = [time_ms, tiebreak]
    step1 = running_aggregates(
        df, keys=[key], order=order, chunk=chunk,
        aggs=[Running("__prev_ms", "max", F.col(time_ms), exclusive=True)],
    )
    starts = F.when(
        F.col("__prev_ms").isNull() | (F.col(time_ms) - F.col("__prev_ms") > F.lit(gap_ms)), F.col(time_ms)
    )
    step2 = running_aggregates(
        step1, keys=[key], order=order, chunk=chunk, aggs=[Running("session_start_ms", "last", starts)]
    )
    return step2.drop("__prev_ms")


def late_window_drop(df: DataFrame, *, order: Sequence[str], event_ms: str, window_ms: int, delay_ms: int) -> DataFrame:
    """Add ``window_start_ms`` and ``lost``: a row is lost when its window's
    end is at or before the watermark (largest earlier event time of the whole
    stream minus ``delay_ms``) at the moment it is read.

    A window is closed by the first row, in ``order``, whose event time less
    the delay reaches its end.  Those first rows form a table with one row per
    window, which the events are compared with; the events are never sorted.
    """
    width = F.lit(window_ms)
    start = (F.floor(F.col(event_ms) / width) * width).cast("long")
    reached = (F.floor((F.col(event_ms) - F.lit(delay_ms)) / width) * width).cast("long")
    place = F.struct(*order)
    ends = (
        df.select(
            F.explode(
                F.array(
                    F.struct(reached.alias("end"), place.alias("closed")),
                    F.struct((start + width).alias("end"), F.when(F.lit(False), place).alias("closed")),
                )
            ).alias("x")
        )
        .where("x.end is not null")
        .groupBy(F.col("x.end").alias("__end"))
        .agg(F.min("x.closed").alias("closed"))
    )
    closed = ends.select("__end", F.min("closed").over(Window.orderBy(F.desc("__end"))).alias("__closed"))
    rows = df.withColumn("window_start_ms", start)
    return (
        rows.join(closed, rows["window_start_ms"] + width == closed["__end"], "left")
        .withColumn("lost", F.coalesce(F.col("__closed") < place, F.lit(False)))
        .drop("__end", "__closed")
    )
