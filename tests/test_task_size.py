"""Tasks get bounded pieces of shuffled data, however large the tables are."""

from __future__ import annotations

import pytest

from rivulet.plans import event_time
from rivulet.session import SCAN_SIZE_CONF, TASK_SIZE, TASK_SIZE_CONF

JOBS = [event_time.browse_hop_counts, event_time.late_drop_window_counts, event_time.browse_tumble_counts]


@pytest.mark.parametrize("job", JOBS)
def test_jobs_bound_their_tasks(spark, tables001, job):
    own = spark.newSession()
    job(own, tables001)
    assert own.conf.get(TASK_SIZE_CONF) == TASK_SIZE
    assert own.conf.get(SCAN_SIZE_CONF) == TASK_SIZE


def test_a_size_set_by_the_session_stays(spark, tables001):
    own = spark.newSession()
    own.conf.set(TASK_SIZE_CONF, "8m")
    event_time.browse_hop_counts(own, tables001)
    assert own.conf.get(TASK_SIZE_CONF) == "8m"


def test_a_scan_size_set_by_the_session_stays(spark, tables001):
    own = spark.newSession()
    own.conf.set(SCAN_SIZE_CONF, "1m")
    counts = event_time.browse_tumble_counts(own, tables001)
    assert own.conf.get(SCAN_SIZE_CONF) == "1m"
    assert counts.count() > 0


def test_shuffled_data_is_cut_however_few_partitions_the_session_sets(spark, tables01):
    own = spark.newSession()
    own.conf.set("spark.sql.shuffle.partitions", "2")
    own.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    own.conf.set(TASK_SIZE_CONF, "16k")
    assert event_time.browse_tumble_counts(own, tables01).rdd.getNumPartitions() > 4
