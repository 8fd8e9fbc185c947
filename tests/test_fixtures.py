"""Small worked examples with known answers, built inside the tests.

Example values are listed in FIXTURES.md.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rivulet.functions.text import words
from rivulet.functions.times import local_text_ms
from rivulet.operators import keyed as K
from rivulet.operators.changelog import retract_messages, upsert_messages
from rivulet.operators.scan import Running, range_chunk, running_aggregates
from rivulet.operators.windows import gap_sessions, late_window_drop
from rivulet.plans.text import length_histogram
from rivulet.operators.changelog import lowest_users

BASE = "2016-01-01 00:00:0"


def _browse_facts(spark):
    rows = [("user_1", f"{BASE}{s}", "product_5") for s in range(7)] + [
        ("user_2", f"{BASE}{s}", "product_3") for s in (1, 2, 5, 6)
    ]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "msg_id long, user_id string, event_time string, product_id string")
    return df.withColumn("event_ms", local_text_ms("event_time"))


def _product_versions(spark):
    rows = [
        (100, "product_5", "name50", 0), (101, "product_5", "name52", 2), (102, "product_5", "name55", 5),
        (103, "product_3", "name32", 2), (104, "product_3", "name35", 5),
    ]
    df = spark.createDataFrame(
        [(m, p, n, f"{BASE}{s}") for m, p, n, s in rows], "vmsg long, product_id string, product_name string, updated_at string"
    )
    return df.withColumn("version_ms", local_text_ms("updated_at"))


EXPECTED_ASOF = {
    ("user_1", 0): "name50", ("user_1", 1): "name50", ("user_1", 2): "name52", ("user_1", 3): "name52",
    ("user_1", 4): "name52", ("user_1", 5): "name55", ("user_1", 6): "name55",
    ("user_2", 2): "name32", ("user_2", 5): "name35", ("user_2", 6): "name35",
}


def _pairs(spark):
    rows = [(1, 3), (1, 5), (1, 7), (1, 4), (1, 2), (2, 2), (2, 4)]
    t0 = dt.datetime(2026, 3, 1, 0, 0, 0)
    return spark.createDataFrame(
        [(i, k, v, t0 + dt.timedelta(milliseconds=100 * i)) for i, (k, v) in enumerate(rows)],
        "seq long, k long, v long, arrival_ts timestamp",
    )


@pytest.mark.parametrize("chunk", [1, 2, 1 << 16])
def test_count_window_average(spark, chunk):
    out = K.count_window_average(_pairs(spark), key="k", order="seq", value="v", chunk=chunk)
    assert sorted((r.k, r.avg) for r in out.collect()) == [(1, 4), (1, 5), (2, 3)]


def test_count_window_average_truncates_toward_zero(spark):
    df = spark.createDataFrame([(0, 1, -1), (1, 1, -2), (2, 1, None), (3, 1, 7)], "seq long, k long, v long")
    out = K.count_window_average(df, key="k", order="seq", value="v")
    assert [(r.seq, r.avg) for r in out.collect()] == [(1, -1)]


@pytest.mark.parametrize("chunk", [1, 3, 1 << 16])
def test_running_sums_and_true_counter(spark, chunk):
    out = running_aggregates(
        _pairs(spark), keys=["k"], order=["seq"], chunk=range_chunk("seq", chunk),
        aggs=[Running("cnt", "count", F.lit(1)), Running("total", "sum", F.col("v"))],
    ).orderBy("seq")
    rows = [(r.k, r.cnt, r.total) for r in out.collect()]
    assert rows == [(1, 1, 3), (1, 2, 8), (1, 3, 15), (1, 4, 19), (1, 5, 21), (2, 1, 2), (2, 2, 6)]


def test_running_aggregates_null_keys_form_a_group(spark):
    df = spark.createDataFrame([(0, None, 1), (1, "a", 2), (2, None, None), (3, None, 4)], "seq long, k string, v long")
    out = running_aggregates(
        df, keys=["k"], order=["seq"], chunk=range_chunk("seq", 2),
        aggs=[Running("s", "sum", F.col("v")), Running("last", "last", F.col("v")), Running("prev", "max", F.col("v"), exclusive=True)],
    ).orderBy("seq")
    assert [(r.s, r.last, r.prev) for r in out.collect()] == [(1, 1, None), (2, 2, None), (1, 1, 1), (5, 4, 1)]


def test_debounce_keyed_on_value(spark):
    out = K.debounce(
        _pairs(spark), key="v", order=["seq"], clock="arrival_ts", hold=F.col("v") < 5, delay_seconds=5, chunk_width=2
    )
    got = sorted((r.k, r.v, r.delayed) for r in out.collect())
    assert got == [(1, 3, True), (1, 5, False), (1, 7, False), (2, 2, True), (2, 4, True)]


def test_debounce_row_exactly_at_deadline_comes_after_emission(spark):
    t0 = dt.datetime(2026, 3, 1)
    df = spark.createDataFrame(
        [(0, 1, 1, t0), (1, 1, 1, t0 + dt.timedelta(seconds=5)), (2, 1, 1, t0 + dt.timedelta(seconds=9))],
        "seq long, k long, v long, arrival_ts timestamp",
    )
    out = K.debounce(df, key="v", order=["seq"], clock="arrival_ts", hold=F.col("v") < 5, delay_seconds=5, chunk_width=1)
    assert sorted(r.seq for r in out.collect()) == [0, 2]


def test_ttl_previous_value(spark):
    t0 = dt.datetime(2026, 3, 1)
    rows = [(0, 1, 5, 0), (1, 1, 6, 9), (2, 1, None, 12), (3, 1, 8, 13), (4, 1, 9, 23), (5, 2, 1, 24)]
    df = spark.createDataFrame(
        [(s, k, v, t0 + dt.timedelta(seconds=t)) for s, k, v, t in rows], "seq long, k long, v long, arrival_ts timestamp"
    )
    out = K.ttl_previous_value(df, key="k", order="seq", clock="arrival_ts", value="v", ttl_seconds=10, chunk=2).orderBy("seq")
    assert [r.prev_v for r in out.collect()] == [None, 5, 6, None, None, None]


def test_idle_restart(spark):
    t0 = dt.datetime(2026, 3, 1)
    rows = [(0, 1, 5, 0), (1, 1, 6, 30), (2, 1, None, 200), (3, 1, 8, 91), (4, 1, 9, 152), (5, 1, 1, 212)]
    df = spark.createDataFrame(
        [(s, k, v, t0 + dt.timedelta(seconds=t)) for s, k, v, t in rows], "seq long, k long, v long, arrival_ts timestamp"
    )
    out = K.idle_restart_running_sum(df, key="k", order="seq", clock="arrival_ts", value="v", idle_seconds=60, chunk=2)
    got = [(r.seq, r.run_cnt, r.run_total) for r in out.orderBy("seq").collect()]
    assert got == [(0, 1, 5), (1, 2, 11), (3, 1, 8), (4, 1, 9), (5, 2, 10)]


def _clicks(spark):
    rows = [("Mary", "./home"), ("Bob", "./cart"), ("Mary", "./prod?id=1"), ("Liz", "./home"), ("Bob", "./prod?id=3")]
    return spark.createDataFrame([(i, u, url) for i, (u, url) in enumerate(rows)], "seq long, user string, url string")


def _click_counts(spark):
    return running_aggregates(
        _clicks(spark), keys=["user"], order=["seq"], chunk=range_chunk("seq", 2),
        aggs=[Running("rows", "count", F.lit(1)), Running("cnt", "count", F.col("url"))],
    )


def test_retract_changelog_per_user(spark):
    msgs = retract_messages(_click_counts(spark), first=F.col("rows") == 1, changed=F.col("url").isNotNull(), value="cnt", keep=["seq", "user"])
    per_user = {}
    for r in msgs.orderBy("seq", F.col("is_add")).collect():
        per_user.setdefault(r.user, []).append(("+" if r.is_add else "-") + str(r.cnt))
    assert per_user == {"Mary": ["+1", "-1", "+2"], "Bob": ["+1", "-1", "+2"], "Liz": ["+1"]}


def test_upsert_changelog_per_user(spark):
    msgs = upsert_messages(_click_counts(spark), first=F.col("rows") == 1, changed=F.col("url").isNotNull())
    assert [(r.user, r.cnt) for r in msgs.orderBy("seq").collect()] == [("Mary", 1), ("Bob", 1), ("Mary", 2), ("Liz", 1), ("Bob", 2)]


def test_lowest_two_breaks_ties_by_user(spark):
    counts = _clicks(spark).groupBy("user").agg(F.count("url").alias("cnt"))
    assert [(r.rank, r.user, r.cnt) for r in lowest_users(counts, 2).collect()] == [(1, "Liz", 1), (2, "Bob", 2)]


def test_nested_aggregate_histogram(spark):
    lengths = [2, 5, 11, 25, 10, 14] + [9] * 9 + [10] * 6
    epoch = dt.datetime(1970, 1, 1)
    rows = [(i + 1, "x" * n, epoch + dt.timedelta(milliseconds=i + 1)) for i, n in enumerate(lengths)]
    df = spark.createDataFrame(rows, "line_id long, line string, written_at timestamp")
    got = sorted((r.cnt, r.lencnt, r.c_tag, r.ts.microsecond // 1000) for r in length_histogram(df).collect())
    assert got == [(1, 5, 1, 6), (7, 1, 1, 21), (9, 1, 1, 15)]


def test_tokenizing_treats_non_ascii_letters_as_separators(spark):
    df = spark.createDataFrame([("Café au_lait, Привет 42x",), (None,), ("",)], "line string")
    got = [r.w for r in df.select(words(F.col("line"), lower=True).alias("w")).collect()]
    assert got == [["caf", "au_lait", "42x"], None, []]


def test_local_time_text_rules(spark):
    texts = ["2026-03-02 00:00:00", "2026-02-30 10:00:00", "2026-03-02 25:00:00", " 2026-03-02 00:00:00",
             "2026-03-02T00:00:00", "1772856263878", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ms for r in df.select(local_text_ms("t").alias("ms")).collect()]
    assert got == [1772380800000, None, None, None, None, None, None, None]


def test_sessions_join_at_exactly_the_gap(spark):
    df = spark.createDataFrame([(1, "u", 0), (2, "u", 10), (3, "u", 21), (4, "v", 5)], "id long, user string, t long")
    out = gap_sessions(df, key="user", time_ms="t", tiebreak="id", gap_ms=10, chunk_ms=7)
    assert sorted((r.user, r.t, r.session_start_ms) for r in out.collect()) == [("u", 0, 0), ("u", 10, 0), ("u", 21, 21), ("v", 5, 5)]


def test_late_window_drop_edge(spark):
    t0 = dt.datetime(2026, 3, 1)
    hour = 3_600_000
    rows = [(1, 0, 2 * hour), (2, 1, hour - 1), (3, 2, hour + 60_000), (4, 3, 2 * hour + 60_000), (5, 4, hour)]
    df = spark.createDataFrame(
        [(m, t0 + dt.timedelta(seconds=a), e) for m, a, e in rows], "msg_id long, arrival_ts timestamp, event_ms long"
    )
    out = late_window_drop(df, order=["arrival_ts", "msg_id"], event_ms="event_ms", window_ms=hour, delay_ms=60_000)
    assert sorted((r.msg_id, r.lost) for r in out.collect()) == [(1, False), (2, True), (3, False), (4, False), (5, True)]


def test_count_of_updates_recovers_word_count(spark, tables001):
    from rivulet.operators.changelog import count_of_updates
    from rivulet.plans import text

    lines = spark.read.parquet(f"{tables001}/text_lines.parquet")
    recovered = count_of_updates(text.running_word_counts(lines, lower=True), "word")
    totals = text.word_totals(lines, "line", lower=True)
    assert recovered.exceptAll(totals).count() == 0 and totals.exceptAll(recovered).count() == 0
