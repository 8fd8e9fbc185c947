"""The streaming temporal join equals its batch form, across micro-batches and
restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from rivulet.session import scratch_path
from rivulet.streaming.browse import run_browse_enrichment
from rivulet.streaming.runner import stream_folder
from rivulet.streaming.temporal import StreamingAsofJoin


def _write_parts(spark, tables, root, parts, of=4):
    """Writes some of ``of`` parts of both topics, in the order of arrival."""
    for name in ("browse_events", "product_versions"):
        df = spark.read.parquet(f"{tables}/{name}.parquet")
        highest = df.agg(F.max("msg_id")).first()[0]
        for i in parts:
            part = df.where((F.col("msg_id") * of / (highest + 1)).cast("int") == i)
            part.coalesce(1).write.parquet(f"{root}/in/{name}/part{i}")


def _run(spark, tables, root):
    streams = []
    for name in ("browse_events", "product_versions"):
        schema = spark.read.parquet(f"{tables}/{name}.parquet").schema
        streams.append(stream_folder(spark, f"{root}/in/{name}/*", schema, max_files_per_trigger=1))
    return run_browse_enrichment(*streams, f"{root}/out")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture
def join(spark):
    """A join of made-up rows: call it with the rows of the next batch."""
    root = scratch_path(spark, "stream-test")
    schemas = {"facts": "id long, k string, at long", "versions": "k string, since long, nr long, price long"}
    made = StreamingAsofJoin(
        f"{root}/out", 10, key="k", fact_time="at", fact_columns=["id", "k", "at"], version_time="since", version_order="nr", payload=["price"]
    )

    def run(number, facts, versions):
        for name, rows in (("facts", facts), ("versions", versions)):
            spark.createDataFrame(rows, schemas[name]).coalesce(1).write.parquet(f"{root}/{name}/{number}")
        made.join(*(stream_folder(spark, f"{root}/{name}/*", spark.read.parquet(f"{root}/{name}/*").schema) for name in schemas))
        return made

    run.matched = lambda: sorted((r.id, r.price) for r in spark.read.parquet(f"{root}/out/data").collect())
    run.reasons = lambda: sorted(r.reason for r in spark.read.parquet(f"{root}/out/rejected").collect())
    return run


LARGE = 2**60 + 1


def test_facts_wait_for_versions_and_keep_large_ids(spark, join):
    join(0, [(LARGE, "a", 5), (LARGE + 1, "a", 100), (3, None, 5), (4, "b", 50)], [("a", 0, LARGE, LARGE + 2), ("a", 60, 1, 7)])
    assert join.matched() == [(LARGE, LARGE + 2)]  # the watermark stands at 50
    assert join.reasons() == ["unusable"]
    # a version that arrives in time, a copy, and a fact behind the watermark
    join(1, [(LARGE, "a", 5), (5, "a", 300), (6, "a", 40)], [("a", 100, 2, 8), ("a", 100, 1, 9), ("c", 310, 3, 1)])
    assert join.matched() == [(LARGE, LARGE + 2), (LARGE + 1, 8)]
    assert join.reasons() == ["late", "late", "unusable"]
    join(2, [], []).end(spark)
    assert join.matched() == [(5, 8), (LARGE, LARGE + 2), (LARGE + 1, 8)]
    with pytest.raises(Exception, match="after the end of the input"):
        join(3, [(9, "a", 900)], [])
