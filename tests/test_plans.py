"""Physical-plan checks: the jobs stay in the JVM, never compare all pairs,
and read only the columns they use."""

import pytest


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_running_aggregates_shuffle_the_input_once(spark, tables001):
    from rivulet.plans.keyed import keyed_running_state

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(keyed_running_state(spark, tables001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    # chunk totals (partial aggregate), carry per key (small), input by (key, chunk)
    assert len(exchanges) == 3
    assert sum("__chunk" in e and "k#" in e for e in exchanges) == 2
