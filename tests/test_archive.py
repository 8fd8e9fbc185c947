"""The hourly archive keeps its rows while its files are replaced."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from rivulet.plans.archive import archive_events, create_archive
from rivulet.session import scratch_path
from rivulet.sinks import tables
from rivulet.streaming.runner import stream_folder

LIMIT = 40_000


def test_compaction_keeps_the_rows_over_stops_and_later_batches(spark, tables001, monkeypatch):
    database = f"test_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch_path(spark, database)}'")
    table, source, out = f"{database}.browse", scratch_path(spark, "events-in"), scratch_path(spark, "events-out")
    create_archive(spark, table)
    events = spark.read.parquet(f"{tables001}/browse_events.parquet")
    # two thirds of the events arrive within one hour
    busy = F.when(F.col("msg_id") % 3 > 0, F.lit("2026-03-02 00:30:00").cast("timestamp")).otherwise(F.date_trunc("day", "arrival_ts"))
    events = events.withColumn("arrival_ts", busy).cache()

    def archive(parts):
        for part in parts:
            events.where(F.col("msg_id") % 4 == part).coalesce(1).write.mode("append").parquet(source)
        archive_events(stream_folder(spark, source, events.schema, max_files_per_trigger=1), table, out)

    def files():
        found = spark.table(table).select("bucket", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"))
        return found.distinct().collect()

    def same_rows(expected):
        rows = spark.table(table).drop("bucket")
        return rows.count() == expected.count() and rows.exceptAll(expected).count() == 0

    archive([0, 1, 2])
    arrived = events.where("msg_id % 4 < 3").distinct()
    before = files()

    real, calls = spark.sql, []

    def stops(text, *args, **kwargs):
        if "SET LOCATION" in text:
            calls.append(text)
            if len(calls) == 2:
                raise OSError("cut off")
        return real(text, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", lambda _, *args, **kwargs: stops(*args, **kwargs))
    with pytest.raises(OSError):
        tables.compact_partitions(spark, table, "bucket", LIMIT)
    monkeypatch.undo()
    spark.catalog.refreshTable(table)
    assert spark.table(table).drop("bucket").distinct().exceptAll(arrived).count() == 0
    assert spark.table(table).select("msg_id").distinct().count() == arrived.count()

    for _ in range(2):
        tables.compact_partitions(spark, table, "bucket", LIMIT)
        assert same_rows(arrived)
        assert len(files()) < len(before) and max(f.size for f in files()) <= LIMIT
    assert sum(f.bucket == "2026-03-02--08" for f in files()) > 1

    archive([3])
    assert spark.table(table).drop("bucket").distinct().count() == events.distinct().count()
    tables.compact_partitions(spark, table, "bucket", LIMIT)
    assert same_rows(events.distinct())


def test_an_empty_table_stays_empty(spark):
    database = f"test_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch_path(spark, database)}'")
    create_archive(spark, f"{database}.browse")
    tables.compact_partitions(spark, f"{database}.browse", "bucket")
    assert spark.table(f"{database}.browse").count() == 0
