"""History tables and knowledge over time, against brute force.  The rows are
made up for the tests."""

from __future__ import annotations

import random
import uuid

import pytest

from rivulet.operators.bitemporal import known_asof_join
from rivulet.plans import history
from rivulet.session import scratch_path


def test_history_does_not_depend_on_the_order_of_arrival(spark):
    name = f"test_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch_path(spark, name)}'")
    schema = "msg_id long, product_id string, product_name string, product_category string, updated_at string"
    draw = random.Random(5)
    rows = [(i, f"p{i % 3}", draw.choice([None, " a", "b"]), "c", f"2026-03-{draw.randint(1, 20):02d} 00:00:00") for i in range(60)]
    rows += [(99, "p0", "bad", "c", "2026-03-32 00:00:00")]
    results = []
    for number, parts in enumerate(([rows], [rows[40:], rows[:20], rows[20:40], rows[20:30]])):
        table = f"{name}.h{number}"
        history.create_history(spark, table)
        for part in parts:
            history.merge_versions(spark.createDataFrame(part, schema), table)
        results.append(sorted(spark.table(table).collect(), key=lambda r: (r.product_id, r.valid_from)))
    assert results[0] == results[1]
    for before, after in zip(results[0], results[0][1:]):
        assert before.valid_to == (after.valid_from if before.product_id == after.product_id else None)
    latest = {(r[1], r[4]): r[0] for r in rows[:60]}
    assert sorted(r.msg_id for r in results[0]) == sorted(latest.values())


@pytest.mark.parametrize("longest_delay", [0, 3_000, 900_000_000])
def test_known_versions_equal_brute_force(spark, longest_delay):
    draw = random.Random(longest_delay)
    span = 40_000_000
    late = lambda: draw.choice([0, draw.randint(-longest_delay // 9, longest_delay)])
    versions = [(draw.choice("aab"), t, t + late() + 0.5, i, draw.choice([None, i])) for i, t in enumerate(draw.choices(range(0, span, 1000), k=150))]
    facts = [(i, draw.choice("aabc"), t, t + late() + draw.choice([0.5, 0.4])) for i, t in enumerate(draw.choices(range(0, span, 1000), k=200))]
    facts += [(900, None, 5, 5.0), (901, "a", None, 5.0)]
    got = known_asof_join(
        spark.createDataFrame(facts, "id long, k string, at long, seen double"),
        spark.createDataFrame(versions, "k string, since long, came double, nr long, price long"),
        key="k", fact_id="id", fact_time="at", fact_arrival="seen", version_time="since", version_arrival="came", version_order="nr",
        payload=["price"],
    )
    expected = []
    for fact_id, key, at, seen in facts:
        known = [(since, nr, price) for k, since, came, nr, price in versions if at is not None and k == key and since <= at and came <= seen]
        if known:
            expected.append((fact_id, max(known, key=lambda v: v[:2])[2]))
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_late_versions_are_not_compared_one_by_one(spark):
    rows = [("a", 1_000 * i, 1_000.0 * i + 500_000, i) for i in range(20)]
    table = spark.createDataFrame(rows, "k string, at long, seen double, id long")
    got = known_asof_join(
        table, table, key="k", fact_id="id", fact_time="at", fact_arrival="seen", version_time="at", version_arrival="seen",
        version_order="id", payload=["id"],
    )
    joins = [line for line in got._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert joins and not any("<=" in line for line in joins)
