"""Decoding policies, encoders and file round trips.

Message texts below are made up for the tests, including the broken ones.
"""

import json

import pytest
from rivulet.session import scratch_path
from rivulet.sinks.search_index import bulk_lines, chunked, send_with_retries
from rivulet.sinks.sequence_files import read_long_text, write_long_text


def _msgs(spark, texts):
    rows = [(i, None if t is None else bytearray(t if isinstance(t, bytes) else t.encode("utf-8"))) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "offset long, value binary")


def test_sequence_files_round_trip(spark):
    rows = [(1, "10"), (2, None), (3, "-5"), (2**40, "é" * 200), (-7, "")]
    df = spark.createDataFrame(rows, "k long, v string")
    path = scratch_path(spark, "seq")
    write_long_text(df, path, key="k", value="v", codec="gzip")
    got = sorted((r.key, r.value) for r in read_long_text(spark, path).collect())
    assert got == sorted((k, v or "") for k, v in rows)


def test_bulk_lines_and_retries(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "order_id long, currency string")
    lines = bulk_lines(docs, index="orders", id_col="order_id").collect()
    assert json.loads(lines[0].action) == {"index": {"_index": "orders", "_id": "1"}}
    assert json.loads(lines[1].source) == {"order_id": 2, "currency": None}
    assert [len(c) for c in chunked(range(100), 42)] == [42, 42, 16]
    calls = []

    def flaky(body):
        calls.append(body)
        if len(calls) < 3:
            raise OSError("temporary failure")

    send_with_retries(flaky, "x", retries=3, backoff_s=0)
    assert len(calls) == 3
    with pytest.raises(OSError):
        send_with_retries(lambda b: (_ for _ in ()).throw(OSError("down")), "x", retries=3, backoff_s=0)


def test_parquet_scan_with_declared_schema_reads_only_declared_columns(spark, tables001):
    from rivulet.plans.files import visits_parquet_sql_projection

    df = visits_parquet_sql_projection(spark, tables001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<user:string,url:string>" in plan
    assert df.count() == spark.read.parquet(f"{tables001}/page_visits.parquet").count()
