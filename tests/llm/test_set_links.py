"""Comparing many sets at once takes little more memory than one matrix of all pairs."""

from __future__ import annotations

import tracemalloc

import numpy as np

from rivulet.llm.near_duplicates import TILE, link_sets


def test_two_tiles_of_sets_are_compared_in_little_memory():
    first = np.arange(2 * TILE, dtype=np.uint64) // np.uint64(4) * np.uint64(100)
    sets = [start + np.arange(20, dtype=np.uint64) for start in first]
    tracemalloc.start()
    links = link_sets(sets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert links.tolist() == [i // 4 * 4 for i in range(2 * TILE)]
    assert peak < 3 * 4 * (2 * TILE) ** 2
