"""Event-time helpers.

Producers write wall-clock text ``yyyy-MM-dd HH:mm:ss`` at a fixed UTC offset.
Only text of exactly that shape with a real date and time is a valid time; the
offset is always explicit, so results never depend on the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact shape of a wall-clock time text; \d is ASCII-only in Java regexes.
LOCAL_TEXT_REGEX = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# The shop's producers write local time at this offset.
SHOP_OFFSET = "+08:00"

_MS_PER_HOUR = 3_600_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_text_timestamp(text: Column | str, offset: str = SHOP_OFFSET) -> Column:
    """TIMESTAMP of a valid local time text, else null (never an error)."""
    t = _col(text)
    parsed = F.try_to_timestamp(F.concat(t, F.lit(offset)), F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    return F.when(t.rlike(LOCAL_TEXT_REGEX), parsed)


def local_text_ms(text: Column | str, offset: str = SHOP_OFFSET) -> Column:
    """Epoch milliseconds of a valid local time text, else null."""
    return F.unix_millis(local_text_timestamp(text, offset))


def epoch_seconds_ms(ts: Column | str) -> Column:
    """Whole epoch seconds of a timestamp times 1000 (the fraction is dropped)."""
    return F.unix_seconds(_col(ts)) * F.lit(1000)


def ms_to_timestamp(ms: Column | str) -> Column:
    return F.timestamp_millis(_col(ms))


def hour_bucket(ms: Column | str, width_ms: int = _MS_PER_HOUR) -> Column:
    """Integer bucket of an epoch-millisecond time, aligned to the epoch."""
    return F.floor(_col(ms) / F.lit(width_ms)).cast("long")


def with_processing_time(df, name: str = "proc_time"):
    """Append the wall clock as a column.  Within one query (or one
    micro-batch) every row gets the same instant, so it is a stable
    processing-time attribute."""
    return df.withColumn(name, F.current_timestamp())


def with_ingestion_time(df, source_ts: str | None = None, name: str = "ingest_time"):
    """Use the time a record entered the system as its event time: the
    source's own timestamp (e.g. a topic's broker time) when given, else the
    current processing time."""
    return df.withColumn(name, F.col(source_ts) if source_ts else F.current_timestamp())
