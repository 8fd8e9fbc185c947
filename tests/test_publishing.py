"""Reminders and index documents over several micro-batches and restarts.  The
events are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rivulet.session import scratch_path
from rivulet.sinks.search_index import BulkFiles
from rivulet.sinks.topics import Topic
from rivulet.streaming.carts import REMINDER, remind_of_carts
from rivulet.streaming.publish import top_products_to_index
from rivulet.streaming.runner import stream_folder

EVENT = "msg_id long, user_id string, product_id string, event_type string, event_time string"


@pytest.fixture
def arrive(spark):
    """Adds a file of events to a topic and returns the topic as a stream."""
    source = scratch_path(spark, "events")

    def add(rows):
        df = spark.createDataFrame(rows, EVENT)
        df.coalesce(1).write.mode("append").parquet(source)
        return stream_folder(spark, source, df.schema, max_files_per_trigger=1)

    return add


def at(hour, minute=0):
    return f"2026-03-{2 + hour // 24:02d} {hour % 24:02d}:{minute:02d}:00"


def test_reminders_come_once_and_when_the_wait_is_over(spark, arrive):
    out = scratch_path(spark, "carts")
    topic = Topic("reminders", "json", f"{out}/topics")
    reminded = lambda: sorted(r.id for r in topic.read(spark).select(F.from_json("value", REMINDER)["msg_id"].alias("id")).collect())
    run = lambda rows: remind_of_carts(arrive(rows), topic, f"{out}/stream")

    run([(1, "a", "p", "cart", at(0)), (2, "a", "q", " CART ", at(1)), (3, "b", "p", "cart", at(2)), (4, "a", "p", "browse", at(9))])
    assert reminded() == []  # the watermark stands at hour 3
    # a late purchase, a repeated cart exactly at and just before the end of a wait, and a bad time
    run([(5, "a", "p", "buy", at(3, 30)), (6, "b", "p", "cart", at(6)), (7, "a", "q", "cart", at(4, 59)), (8, "a", "q", "cart", "soon")])
    run([(9, "c", "p", "buy", at(13))])  # hour 7: waits from up to hour 3 are over
    assert reminded() == [3]
    run([(1, "a", "p", "cart", at(0)), (10, "c", "p", "buy", at(40))]).end(spark)  # a copy, long after
    assert reminded() == [3, 6, 7]


def test_products_that_drop_out_of_the_ranking_are_deleted(spark, arrive):
    out = scratch_path(spark, "ranking")
    files = BulkFiles(f"{out}/bulk")
    products = spark.createDataFrame(
        [("p1", "one", "x"), ("p2", "two", "x"), ("p3", None, "x"), ("p4", "four", None)], "product_id string, product_name string, product_category string"
    )
    ids = iter(range(100))
    views = lambda *names: [(next(ids), "u", name, "browse", None) for name in names]
    first = views("p1", "p1", "p2", "p4", "unknown")
    for rows in (first, views("p2", "p2", "p3") + first[:2], views("p3", "p3", "p3", "p3")):
        top_products_to_index(arrive(rows), products, index="top", publish=files.write, out=out, ranks=2)
    documents = files.documents(spark, "product_id string, category string, rank int, product_name string, views long").collect()
    assert sorted((d.product_id, d.category, d["rank"], d.product_name, d.views) for d in documents) == [
        ("p2", "x", 2, "two", 3), ("p3", "x", 1, None, 5), ("p4", None, 1, "four", 1),
    ]
    lines = spark.read.parquet(f"{out}/bulk")
    assert [r["batch"] for r in lines.where(F.col("action").contains('"delete"')).collect()] == [2]
    assert lines.where(F.col("action").contains("p4")).count() == 1  # unchanged documents are not sent again
