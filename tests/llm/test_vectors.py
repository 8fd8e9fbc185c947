"""Vector search and hard negatives against brute force.  The vectors are made
up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm import vector_grid
from rivulet.llm.exact_search import search_exactly
from rivulet.llm.hard_negatives import Codes, Estimator, mine_hard_negatives

ODD = [None, [], [0.0] * 8, [math.nan] + [0.1] * 7, [math.inf] * 8, [None] + [0.1] * 7, [0.3] * 3, [0.2] * 3, [3e30] * 8, [-3e30] * 8]


@pytest.fixture(scope="module")
def vectors():
    """(id, vector, label): groups of near and exact copies, and odd rows."""
    draw = np.random.default_rng(3)
    middles = draw.normal(size=(12, 8))
    rows = [(i, [float(np.float32(x)) for x in middles[i % 12] + draw.normal(size=8) * draw.choice([0, 0.3])], i % 5) for i in range(600)]
    rows += [(600 + i, vector, i % 2) for i, vector in enumerate(ODD * 2)]
    return rows + rows[:7] + [(None, [0.1] * 8, 1), (700, [0.1] * 8, None)]


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, own string").repartition(3)


def scored(spark, rows, scale):
    """Each usable vector once, as whole numbers, in the precision of the column."""
    usable = {}
    for r in frame(spark, rows).collect():
        if r.vec_id is not None and r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding):
            usable[r.vec_id] = ([math.floor(scale * x) for x in r.embedding], r.label)
    return usable


def product(a, b):
    return max(1 - 2**63, min(2**63 - 1, sum(x * y for x, y in zip(a, b))))


def nearest(usable, query):
    vector = usable[query][0]
    others = [(-product(vector, v), i) for i, (v, _) in usable.items() if i != query and len(v) == len(vector)]
    return [(i, -minus) for minus, i in sorted(others)]


@pytest.mark.parametrize("least_rows", [4096, 50])
def test_search_equals_brute_force(spark, vectors, monkeypatch, least_rows):
    monkeypatch.setattr(vector_grid, "LEAST_ROWS", least_rows)
    got = search_exactly(frame(spark, vectors), F.col("id") % 4 == 0, 10, 1024).collect()
    usable = scored(spark, vectors, 1024)
    want = [(q, rank, *match) for q in usable if q % 4 == 0 for rank, match in enumerate(nearest(usable, q)[:10], 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_lists_of_many_parts_are_merged_in_a_tree(spark):
    found = spark.range(1000).select(F.lit(1).alias("q"), F.col("id").alias("part"), "id", (F.col("id") % 500).alias("score"))
    got = vector_grid.merged_best(found, ["q"], 3, 1000).orderBy("rank").collect()
    assert [(r["rank"], r["id"], r["score"]) for r in got] == [(1, 499, 499), (2, 999, 499), (3, 498, 498)]


def test_hard_negatives_equal_brute_force(spark, vectors):
    got = mine_hard_negatives(frame(spark, vectors), F.col("id") % 4 == 0, 256).collect()
    usable = {i: v for i, v in scored(spark, [r for r in vectors if r[2] is not None], 256).items()}
    want = []
    for q in usable:
        if q % 4:
            continue
        matches = nearest(usable, q)
        for p, high in [m for m in matches if usable[m[0]][1] == usable[q][1]][:5]:
            fits = [m for m in matches if usable[m[0]][1] != usable[q][1] and 50 * high <= 100 * m[1] <= 95 * high]
            want += [(q, p, rank, n, high, score) for rank, (n, score) in enumerate(fits[:3], 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_no_usable_rows_give_nothing(spark):
    for rows in ([], [(1, None, 1)], [(4, [0.5], 1)]):
        assert search_exactly(frame(spark, rows), F.col("id") % 4 == 0, 10, 1024).count() == 0
        assert mine_hard_negatives(frame(spark, rows), F.col("id") % 4 == 0, 256).count() == 0


@pytest.mark.parametrize("length", [1, 8, 64, 100])
def test_intervals_hold_the_inner_product_and_tell_vectors_apart(length):
    draw = np.random.default_rng(length)
    rows = np.floor(256 * draw.normal(size=(300, length)))
    anchors = np.vstack([rows[:20] + 5, np.zeros((1, length))])
    least, most = Estimator(anchors).intervals(Codes.of(rows))
    exact = anchors @ rows.T
    assert (least <= exact).all() and (exact <= most).all()
    limits = np.linalg.norm(anchors, axis=1)[:-1, None] * np.linalg.norm(rows, axis=1)
    assert (most[:-1] < 0.9 * limits).mean() > (0.5 if length >= 64 else 0)
