"""Topic jobs against a plain-Python reading of the same records."""

import datetime as dt
import json
import re

import pandas as pd
import pytest

from rivulet.plans import publish

FIELDS = ["rowtime", "amount", "currency", "eventTime"]
LOCAL = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")


def _loose_json(text):
    """Parse JSON that may use unquoted or single-quoted names and values."""
    try:
        return json.loads(text)
    except ValueError:
        pass
    fixed = re.sub(r"([{,])\s*([A-Za-z_][A-Za-z0-9_]*)\s*:", r'\1"\2":', text)
    fixed = re.sub(r"'([^'\"]*)'", r'"\1"', fixed)
    return json.loads(fixed)


def _decode(value):
    """(accepted, fields) of one raw message, by the documented rules."""
    if value is None:
        return False, None
    try:
        text = bytes(value).decode("utf-8")
        obj = _loose_json(text)
    except (UnicodeDecodeError, ValueError):
        return False, None
    if not isinstance(obj, dict):
        return False, None

    def as_int(v, bits):
        if v is None or isinstance(v, bool):
            return None
        try:
            n = int(v) if not isinstance(v, float) else None
        except (TypeError, ValueError):
            return None
        return n if n is not None and -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None

    def as_text(v):
        return None if v is None else (v if isinstance(v, str) else json.dumps(v, separators=(",", ":")))

    return True, (as_text(obj.get("rowtime")), as_int(obj.get("amount"), 32), as_text(obj.get("currency")),
                  as_int(obj.get("eventTime"), 64))


def _local_ms(text):
    if text is None or not LOCAL.match(text):
        return None
    try:
        t = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone(dt.timedelta(hours=8)))
    except ValueError:
        return None
    return int(t.timestamp() * 1000)


@pytest.fixture(scope="module")
def raw_orders(tables01):
    df = pd.read_parquet(f"{tables01}/topic_messages.parquet")
    df = df[df["topic"] == "shop.orders"].drop_duplicates(["topic", "partition", "offset"])
    return [(int(r.partition), int(r.offset), r.value) for r in df.itertuples()]


def test_order_messages_parse_back(spark, tables01):
    rows = publish.orders_to_topic_json(spark, tables01).collect()
    orders = pd.read_parquet(f"{tables01}/order_stream.parquet").drop_duplicates("order_id")
    assert len(rows) == len(orders)
    parsed = sorted((json.dumps(json.loads(r.value), sort_keys=True) for r in rows))

    def norm(x):
        return None if pd.isna(x) else x

    exp = sorted(
        json.dumps({"rowtime": norm(r.rowtime), "amount": None if pd.isna(r.amount) else int(r.amount),
                    "currency": norm(r.currency), "eventTime": int(r.event_time)}, sort_keys=True)
        for r in orders.itertuples()
    )
    assert parsed == exp
    assert all(list(json.loads(r.value)) == FIELDS for r in rows)


def test_browse_messages_carry_event_time(spark, tables01):
    rows = publish.browse_to_topic_with_timestamps(spark, tables01).collect()
    for r in rows[:2000]:
        v = json.loads(r.value)
        assert list(v) == ["userID", "eventTime", "eventType", "productID", "productPrice", "eventTimeTimestamp"]
        assert v["eventTimeTimestamp"] == _local_ms(v["eventTime"])
