"""The warehouse table holds every accepted order once, whatever is repeated."""

from __future__ import annotations

import uuid

import pytest

from rivulet.plans import inputs, warehouse
from rivulet.session import scratch_path
from rivulet.sinks.tables import append_batch_once


@pytest.fixture
def table(spark):
    database = f"test_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch_path(spark, database)}'")
    warehouse.create_orders_table(spark, f"{database}.orders")
    return f"{database}.orders"


def test_a_repeated_or_cut_off_batch_adds_its_rows_once(spark, table, monkeypatch):
    rows = spark.range(100).selectExpr(
        "1 AS partition", "id AS offset", "'t' AS rowtime", "1 AS amount", "'c' AS currency", "1 AS rate", "1L AS converted",
        "CAST(20260301 + id % 4 AS STRING) AS dt",
    )
    from rivulet.sinks import tables

    moved, move = [], tables.move

    def failing(fs, source, target):
        if len(moved) == 3:
            raise OSError("made up for the test: the job stops here")
        moved.append(target)
        move(fs, source, target)

    monkeypatch.setattr(tables, "move", failing)
    with pytest.raises(OSError):
        append_batch_once(rows, table, "dt", 0, "w")
    monkeypatch.undo()
    for _ in range(2):
        append_batch_once(rows, table, "dt", 0, "w")
    append_batch_once(rows, table, "dt", 0, "another")
    got = spark.table(table).groupBy("offset").count()
    assert got.count() == 100 and got.where("count != 2").count() == 0
    assert spark.sql(f"SHOW PARTITIONS {table}").count() == 4
