"""Order statistics against sorted lists."""

from __future__ import annotations

import random

from rivulet.operators.ranks import values_at


def test_values_at_ranks_equal_a_sorted_list(spark):
    draw = random.Random(1)
    rows = [(draw.randint(-(10**15), 10**15), draw.choice([3, 3, 3, 7]), 5) for _ in range(2_000)]
    ranks = [1, 2, 400, 1_000, 1_999, 2_000]
    found = values_at(spark.createDataFrame(rows, "a long, b long, c long"), {"a": ranks, "b": ranks, "c": [1]})
    columns = [sorted(column) for column in zip(*rows, strict=True)]
    assert found == {"a": [columns[0][r - 1] for r in ranks], "b": [columns[1][r - 1] for r in ranks], "c": [5]}


def test_no_ranks_of_an_empty_table(spark):
    assert values_at(spark.createDataFrame([], "a long"), {"a": []}) == {"a": []}
