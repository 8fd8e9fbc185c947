"""How sorted contents are cut into shards.  The contents are made up."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from rivulet.llm.anchors import _shards


def batches(anchors, sizes, rows):
    contents = [b"x" * size for size in sizes]
    numbers = pa.array(np.arange(len(anchors)))
    whole = pa.RecordBatch.from_arrays([pa.array(anchors, pa.int64()), numbers, numbers, numbers, pa.array(contents, pa.binary())], list("abcde"))
    return [whole.slice(i, rows) for i in range(0, len(anchors), rows)] + [whole.slice(0, 0)]


@pytest.mark.parametrize("rows", [1, 7, 10_000])
def test_shards_keep_their_size_unless_they_hold_one_anchor(rows):
    draw = np.random.default_rng(rows)
    anchors = np.sort(np.append(draw.integers(0, 400, 2_000), [77] * 500))
    sizes = draw.integers(0, 100, len(anchors))
    shards = list(_shards(iter(batches(anchors, sizes, rows)), 5_000))
    assert np.concatenate([s["b"].to_numpy() for s in shards]).tolist() == list(range(len(anchors)))
    ends = [(s["a"][0].as_py(), s["a"][-1].as_py()) for s in shards]
    assert all(last < first for (_, last), (first, _) in zip(ends, ends[1:]))
    largest = max(sizes[anchors == a].sum() for a in set(anchors) - {77})
    for shard in shards:
        size = sum(len(x) for x in shard.column(4).to_pylist())
        assert size < 5_000 + largest or 77 in shard["a"].to_pylist()
    assert len(shards) > sizes.sum() / 12_000
