"""Hash trees and their versions against trees built in one piece.  The rows are
made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from rivulet.llm.manifest import BLOCK, row_digest, version_tree


def joined(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def whole_tree(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([joined(*levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def expected(leaves):
    """{(key, id, leaf): (subroot, root, proof, folded root, copied nodes)}"""
    keys = sorted({key for key, *_ in leaves}, key=lambda k: (k is not None, (k or "").encode()))
    own = {k: sorted([x[1:] for x in leaves if x[0] == k], key=lambda x: (x[0] is not None, x[0] or 0, x[1])) for k in keys}
    trees = {k: whole_tree([leaf for _, leaf, _ in own[k]]) for k in keys}
    top = whole_tree([trees[k][-1][0] for k in keys])
    out = []
    for number, key in enumerate(keys):
        for place, (leaf_id, leaf, changed) in enumerate(own[key]):
            siblings, node, copied = [], changed or leaf, []
            for tree, at in ((trees[key], place), (top, number)):
                for level in tree[:-1]:
                    first = at // 8 * 8
                    left, right = level[first:at], level[at + 1 : first + 8]
                    siblings += left + right
                    node = joined(*left, node, *right)
                    copied.append(node)
                    at //= 8
            out.append((key, leaf_id, leaf, trees[key][-1][0], top[-1][0], joined(*siblings), node, copied if changed else None))
    return out


@pytest.mark.parametrize(
    "sizes",
    [{}, {"a": 1}, {"a": 1, None: 1}, {None: 9, "": 8, "é": 65, "z": 1}, {"large": 2 * BLOCK + 1, "small": 3}, {f"k{i}": 2 for i in range(70)}],
)
def test_versions_equal_those_of_a_whole_tree(spark, sizes):
    leaves = [(k, i * 7 % n, joined(str(k), str(i)), joined("new", str(i)) if i % 3 == 0 else None) for k, n in sizes.items() for i in range(n)]
    leaves += [(k, None, "same", None) for k in sizes for _ in range(2)]  # repeated rows without an id
    got = version_tree(spark.createDataFrame(leaves, "key string, id long, digest string, changed string").repartition(3)).collect()
    order = lambda row: repr(row[:3]) + row[5]
    assert sorted(map(tuple, got), key=order) == sorted(expected(leaves), key=order)


def test_row_digest_tells_nulls_and_borders_apart(spark):
    rows = [("ab", "c", 1), ("a", "bc", 1), (None, "", 1), ("", None, 1), ("-", "é", None)]
    df = spark.createDataFrame(rows, "a string, b string, n int")
    got = [r[0] for r in df.select(row_digest([F.col("a"), F.col("b"), F.col("n")])).collect()]
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    assert got == [joined(*map(part, row)) for row in rows]
    assert len(set(got)) == len(rows)
