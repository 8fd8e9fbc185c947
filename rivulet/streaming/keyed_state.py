"""Per-key running state for streams, as ``applyInPandasWithState``
processors.

Each key's new rows of a micro-batch arrive as pandas frames; the processor
sorts them by the declared order, continues the key's state (a count, a sum,
a last value) and emits one row per input row.  The batch twins of these
processors live in ``rivulet.operators.keyed`` and ``rivulet.operators.scan``;
results are equal whenever each micro-batch holds later rows than the one
before, which is what a file or topic replay in arrival order gives.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import BinaryType, BooleanType, LongType, StructField, StructType, TimestampType

from rivulet.session import ship_package


def running_count_processor(order: Sequence[str], out_cols: Sequence[str], count_col: str = "count"):
    """Emit every row with its key's running row count."""
    order = list(order)
    out_cols = list(out_cols)

    def process(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        seen = state.get[0] if state.exists else 0
        frames = [p for p in pdfs if len(p)]
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True).sort_values(order, kind="stable")
        pdf[count_col] = range(seen + 1, seen + 1 + len(pdf))
        state.update((int(seen + len(pdf)),))
        yield pdf[out_cols]

    return process


def running_count(stream: DataFrame, *, key: str, order: Sequence[str], count_col: str = "count") -> DataFrame:
    """Append-mode stream of every row with its key's running count."""
    ship_package(stream.sparkSession)
    out_cols = [*stream.columns, count_col]
    schema = StructType([*stream.schema.fields, StructField(count_col, LongType(), False)])
    state_schema = StructType([StructField("seen", LongType(), False)])
    return stream.groupBy(key).applyInPandasWithState(
        running_count_processor(order, out_cols, count_col), schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )


def running_sum_processor(order: Sequence[str], value: str, out_cols: Sequence[str]):
    """Emit every row with its key's running count (``cnt``) and sum
    (``total``) of ``value``."""
    order = list(order)
    out_cols = list(out_cols)

    def process(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        cnt, total = state.get if state.exists else (0, 0)
        frames = [p for p in pdfs if len(p)]
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True).sort_values(order, kind="stable")
        vals = pdf[value].astype("int64")
        pdf["cnt"] = range(cnt + 1, cnt + 1 + len(pdf))
        pdf["total"] = vals.cumsum() + total
        state.update((int(cnt + len(pdf)), int(total + vals.sum())))
        yield pdf[out_cols]

    return process


def running_sum(stream: DataFrame, *, key: str, order: Sequence[str], value: str) -> DataFrame:
    """Append-mode stream of rows with non-null ``value`` and their key's
    running count and sum."""
    ship_package(stream.sparkSession)
    s = stream.where(stream[value].isNotNull())
    out_cols = [*s.columns, "cnt", "total"]
    schema = StructType([*s.schema.fields, StructField("cnt", LongType(), False), StructField("total", LongType(), False)])
    state_schema = StructType([StructField("cnt", LongType(), False), StructField("total", LongType(), False)])
    return s.groupBy(key).applyInPandasWithState(
        running_sum_processor(order, value, out_cols), schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )


def debounce_processor(clock_col: str, order: Sequence[str], hold_below: int, key_col: str, delay_ms: int,
                       out_cols: Sequence[str]):
    """Per key: pass rows whose key is ``hold_below`` or more at once; hold
    the others ``delay_ms`` of the clock, a newer held row replacing the held
    one, and emit a held row at its deadline.  The clock column is the
    watermarked event time, so deadlines fire when the watermark passes."""
    order = list(order)
    out_cols = list(out_cols)
    data_cols = [c for c in out_cols if c not in ("emit_ts", "delayed")]

    def process(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        held = pickle.loads(state.get[0]) if state.exists else None
        out = []
        frames = [] if state.hasTimedOut else [p for p in pdfs if len(p)]
        if frames:
            pdf = pd.concat(frames, ignore_index=True).sort_values(order, kind="stable")
            ts = pd.to_datetime(pdf[clock_col], utc=True)
            clocks = ((ts - pd.Timestamp(0, tz="UTC")) // pd.Timedelta(microseconds=1)).to_numpy()
            for i, rec in enumerate(pdf[data_cols].to_dict("records")):
                now = int(clocks[i])
                if held is not None and held[0] <= now:
                    out.append({**held[1], "emit_ts": held[0], "delayed": True})
                    held = None
                if rec[key_col] >= hold_below:
                    out.append({**rec, "emit_ts": now, "delayed": False})
                else:
                    held = (now + delay_ms * 1000, rec)
        wm = state.getCurrentWatermarkMs()
        if held is not None and held[0] <= wm * 1000:
            out.append({**held[1], "emit_ts": held[0], "delayed": True})
            held = None
        if held is None:
            if state.exists:
                state.remove()
        else:
            state.update((pickle.dumps(held),))
            state.setTimeoutTimestamp(max(-(-held[0] // 1000), wm + 1))
        if out:
            res = pd.DataFrame.from_records(out)
            res["emit_ts"] = pd.to_datetime(res["emit_ts"], unit="us", utc=True)
            yield res[out_cols]

    return process


def debounce_stream(stream: DataFrame, *, key: str, clock: str, order: Sequence[str], hold_below: int,
                    delay_seconds: int, watermark_delay: str | None = "10 minutes") -> DataFrame:
    """Streaming twin of ``rivulet.operators.keyed.debounce`` keyed on
    ``key``.  ``clock`` is a TIMESTAMP column (arrival or broker time) with
    a watermark of ``watermark_delay`` (``None`` when the caller declared it
    already); it must exceed the clock's disorder so that no row ever falls
    behind the watermark."""
    ship_package(stream.sparkSession)
    s = stream if watermark_delay is None else stream.withWatermark(clock, watermark_delay)
    data_cols = [c for c in stream.columns]
    out_cols = [*data_cols, "emit_ts", "delayed"]
    schema = StructType(
        [*stream.schema.fields, StructField("emit_ts", TimestampType(), True), StructField("delayed", BooleanType(), False)]
    )
    state_schema = StructType([StructField("held", BinaryType(), True)])
    return s.groupBy(key).applyInPandasWithState(
        debounce_processor(clock, order, hold_below, key, delay_seconds * 1000, out_cols),
        schema, state_schema, "append", GroupStateTimeout.EventTimeTimeout,
    )


def count_changelog_processor(order: Sequence[str], value: str, key_col: str, seq_col: str, retract: bool):
    """Per key: the running count of non-null ``value`` published as a
    retract changelog (``is_add`` rows) or an upsert changelog."""
    order = list(order)

    def process(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        rows, cnt = state.get if state.exists else (0, 0)
        frames = [p for p in pdfs if len(p)]
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True).sort_values(order, kind="stable")
        out = []
        for seq, val in zip(pdf[seq_col].tolist(), pdf[value].tolist()):
            rows += 1
            changed = val is not None and not (isinstance(val, float) and pd.isna(val))
            if changed:
                cnt += 1
            if rows == 1:
                out.append((seq, True, cnt) if retract else (seq, cnt))
            elif changed:
                if retract:
                    out.append((seq, False, cnt - 1))
                    out.append((seq, True, cnt))
                else:
                    out.append((seq, cnt))
        state.update((int(rows), int(cnt)))
        if out:
            cols = [seq_col, "is_add", "cnt"] if retract else [seq_col, "cnt"]
            res = pd.DataFrame.from_records(out, columns=cols)
            res[key_col] = key[0]
            yield res[[seq_col, "is_add", key_col, "cnt"] if retract else [seq_col, key_col, "cnt"]]

    return process


def count_changelog(stream: DataFrame, *, key: str, order: Sequence[str], value: str, seq: str,
                    retract: bool) -> DataFrame:
    """Append-mode stream of changelog messages for a per-key running count
    of non-null ``value`` (see ``rivulet.operators.changelog`` for the batch
    form)."""
    ship_package(stream.sparkSession)
    key_field = stream.schema[key]
    fields = [stream.schema[seq]]
    if retract:
        fields.append(StructField("is_add", BooleanType(), False))
    fields += [key_field, StructField("cnt", LongType(), False)]
    state_schema = StructType([StructField("rows", LongType(), False), StructField("cnt", LongType(), False)])
    return stream.groupBy(key).applyInPandasWithState(
        count_changelog_processor(order, value, key, seq, retract), StructType(fields), state_schema, "append",
        GroupStateTimeout.NoTimeout,
    )


def _micros(series: pd.Series):
    ts = pd.to_datetime(series, utc=True)
    return ((ts - pd.Timestamp(0, tz="UTC")) // pd.Timedelta(microseconds=1)).tolist()


def ttl_value_processor(order: Sequence[str], clock: str, value: str, ttl_us: int, out_cols: Sequence[str]):
    """Per key: report the held value when it was written less than the TTL
    before the row, then hold the row's own value (a null clears)."""
    order = list(order)
    out_cols = list(out_cols)

    def process(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        held_t, held_v = pickle.loads(state.get[0]) if state.exists else (None, None)
        frames = [p for p in pdfs if len(p)]
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True).sort_values(order, kind="stable")
        prev = []
        for t, v in zip(_micros(pdf[clock]), pdf[value].astype("object").tolist()):
            fresh = held_t is not None and held_v is not None and t < held_t + ttl_us
            prev.append(held_v if fresh else None)
            v = None if v is None or (isinstance(v, float) and pd.isna(v)) else int(v)
            held_t, held_v = t, v
        state.update((pickle.dumps((held_t, held_v)),))
        pdf["prev_v"] = pd.array(prev, dtype="Int64")
        yield pdf[out_cols]

    return process


def ttl_value(stream: DataFrame, *, key: str, order: Sequence[str], clock: str, value: str, ttl_seconds: int) -> DataFrame:
    """Streaming twin of ``rivulet.operators.keyed.ttl_previous_value``."""
    ship_package(stream.sparkSession)
    out_cols = [*stream.columns, "prev_v"]
    schema = StructType([*stream.schema.fields, StructField("prev_v", LongType(), True)])
    state_schema = StructType([StructField("held", BinaryType(), True)])
    return stream.groupBy(key).applyInPandasWithState(
        ttl_value_processor(order, clock, value, ttl_seconds * 1_000_000, out_cols), schema, state_schema, "append",
        GroupStateTimeout.NoTimeout,
    )


def idle_restart_processor(order: Sequence[str], clock: str, value: str, idle_us: int, out_cols: Sequence[str]):
    """Per key: running count and sum that start over after an idle gap."""
    order = list(order)
    out_cols = list(out_cols)

    def process(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        last_t, cnt, total = pickle.loads(state.get[0]) if state.exists else (None, 0, 0)
        frames = [p for p in pdfs if len(p)]
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True).sort_values(order, kind="stable")
        cnts, totals = [], []
        for t, v in zip(_micros(pdf[clock]), pdf[value].astype("int64").tolist()):
            if last_t is None or t > last_t + idle_us:
                cnt, total = 0, 0
            cnt, total, last_t = cnt + 1, total + v, t
            cnts.append(cnt)
            totals.append(total)
        state.update((pickle.dumps((last_t, cnt, total)),))
        pdf["run_cnt"] = cnts
        pdf["run_total"] = totals
        yield pdf[out_cols]

    return process


def idle_restart_sum(stream: DataFrame, *, key: str, order: Sequence[str], clock: str, value: str,
                     idle_seconds: int) -> DataFrame:
    """Streaming twin of ``rivulet.operators.keyed.idle_restart_running_sum``;
    rows with a null value are skipped."""
    ship_package(stream.sparkSession)
    s = stream.where(stream[value].isNotNull())
    out_cols = [*s.columns, "run_cnt", "run_total"]
    schema = StructType([*s.schema.fields, StructField("run_cnt", LongType(), False),
                         StructField("run_total", LongType(), False)])
    state_schema = StructType([StructField("run", BinaryType(), True)])
    return s.groupBy(key).applyInPandasWithState(
        idle_restart_processor(order, clock, value, idle_seconds * 1_000_000, out_cols), schema, state_schema, "append",
        GroupStateTimeout.NoTimeout,
    )


def count_window_processor(order: Sequence[str], value: str, seq_col: str, key_col: str, size: int):
    """Per key: the integer mean (truncated toward zero) of every ``size``
    consecutive values; a partial group waits in state."""
    order = list(order)

    def process(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        pending = pickle.loads(state.get[0]) if state.exists else []
        frames = [p for p in pdfs if len(p)]
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True).sort_values(order, kind="stable")
        out = []
        for seq, v in zip(pdf[seq_col].tolist(), pdf[value].astype("int64").tolist()):
            pending.append(v)
            if len(pending) == size:
                total = sum(pending)
                avg = abs(total) // size * (1 if total >= 0 else -1)
                out.append((key[0], seq, avg))
                pending = []
        state.update((pickle.dumps(pending),))
        if out:
            yield pd.DataFrame.from_records(out, columns=[key_col, seq_col, "avg"])

    return process


def count_window_average(stream: DataFrame, *, key: str, order: Sequence[str], value: str, seq: str,
                         size: int = 2) -> DataFrame:
    """Streaming twin of ``rivulet.operators.keyed.count_window_average``."""
    ship_package(stream.sparkSession)
    s = stream.where(stream[value].isNotNull())
    schema = StructType([stream.schema[key], stream.schema[seq], StructField("avg", LongType(), False)])
    state_schema = StructType([StructField("pending", BinaryType(), True)])
    return s.groupBy(key).applyInPandasWithState(
        count_window_processor(order, value, seq, key, size), schema, state_schema, "append",
        GroupStateTimeout.NoTimeout,
    )
