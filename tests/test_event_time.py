import pytest
from pyspark.sql import functions as F

from rivulet.plans import event_time as T
from tests.oracle import assert_same_rows, duck

CASES = [
    (T.event_time_disorder_audit, T.EVENT_TIME_DISORDER_AUDIT_SQL),
    (T.ascending_time_check, T.ASCENDING_TIME_CHECK_SQL),
    (T.punctuated_watermark_audit, T.PUNCTUATED_WATERMARK_AUDIT_SQL),
    (T.wall_clock_late_flags, T.WALL_CLOCK_LATE_FLAGS_SQL),
    (T.arrival_time_tumble_counts, T.ARRIVAL_TIME_TUMBLE_COUNTS_SQL),
    (T.browse_tumble_counts, T.BROWSE_TUMBLE_COUNTS_SQL),
    (T.browse_hop_counts, T.BROWSE_HOP_COUNTS_SQL),
    (T.browse_sessions, T.BROWSE_SESSIONS_SQL),
    (T.late_drop_window_counts, T.LATE_DROP_WINDOW_COUNTS_SQL),
    (T.window_distinct_products, T.WINDOW_DISTINCT_PRODUCTS_SQL),
    (T.browse_epoch_event_time, T.BROWSE_EPOCH_EVENT_TIME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables01, job, sql):
    assert_same_rows(job(spark, tables01), duck(tables01), sql)


def test_approx_distinct_users_within_five_percent(spark, tables01):
    est = T.window_distinct_users_approx(spark, tables01)
    exact = (
        T._timed_browse(spark, tables01)
        .groupBy(F.window(F.timestamp_millis("event_ms"), "1 hour").start.alias("window_start"))
        .agg(F.countDistinct("user_id").alias("exact"))
    )
    rows = est.join(exact, "window_start").collect()
    assert rows and len(rows) == est.count() == exact.count()
    for r in rows:
        assert abs(r.users_est - r.exact) <= 0.05 * r.exact


def test_fail_mode_raises_on_first_violation(spark, tables01):
    with pytest.raises(Exception, match="event time decreased"):
        T.ascending_time_check(spark, tables01, fail=True).collect()
