"""Comparing some vectors with all vectors, in the cells of a grid.

Queries are dealt out to columns and rows to rows of a grid, by their ids.  A
cell holds a bounded number of both, so every pair meets in exactly one task,
whatever labels or copies there are.  Each cell keeps the best matches of its
queries; those lists are merged in a tree of bounded fan-in.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_COMPONENTS = 2**23  # of each side of a cell, 32 MB as single floats
LEAST_ROWS = 4096  # of a cell's rows, before more cells are made to use idle cores
FAN_IN = 64
NO_MATCH = -np.inf


def usable_vectors(df: DataFrame, vec_id: str, vector: str, *more: str) -> DataFrame:
    """(id, vector, *more) of the rows that can be compared: with an id, and a
    vector without null, infinite or undefined components.  Of several rows with
    one id, the least vector stays."""
    unusable = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = df.where(F.col(vec_id).isNotNull() & F.col(vector).isNotNull() & ~unusable)
    kept = kept.select(F.col(vec_id).alias("id"), F.struct(F.col(vector).alias("vector"), *more).alias("own"))
    return kept.groupBy("id").agg(F.min("own").alias("own")).select("id", "own.*")


def compared_in_cells(queries: DataFrame, rows: DataFrame, build: Callable, names: Sequence[str]) -> tuple[DataFrame, int]:
    """Calls ``build(queries, rows)`` with the Arrow tables of every cell that
    has both.  It returns arrays of whole numbers for the columns ``names``; the
    rows' ``part`` is added to them.

    Both frames need the columns id and vector; only vectors of equal length
    meet.  Also returns how many parts the rows were dealt to.
    """
    columns = [*names, "part"]

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({name: pa.array([], pa.int64()) for name in columns})
        found = [np.asarray(values, np.int64) for values in build(left, right)]
        return pa.table(dict(zip(columns, [*found, np.full(len(found[0]), right["part"][0].as_py(), np.int64)])))

    sizes = [df.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first() for df in (queries, rows)]
    query_parts, parts = (-(-max(1, count * length) // CELL_COMPONENTS) for count, length in sizes)
    parts = max(parts, min(rows.sparkSession.sparkContext.defaultParallelism, -(-max(1, sizes[1][0]) // LEAST_ROWS)))

    def dealt(df: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        # columns of its own, since both sides may come from one frame
        spread = df.select([F.col(c).alias(c) for c in df.columns]).withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_parts)).cast("int"))
        spread = spread.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))))
        # a set number of tasks: cells are small to send, but long to compare
        return spread.withColumn("length", F.size("vector")).repartition(2 * query_parts * parts, *cell)

    cell = ["length", "query_part", "part"]
    left = dealt(queries, "query_part", query_parts, "part", parts).groupBy(*cell)
    right = dealt(rows, "part", parts, "query_part", query_parts).groupBy(*cell)
    return left.cogroup(right).applyInArrow(compare, ", ".join(f"{name} long" for name in columns)), parts


def matrix(column: pa.ChunkedArray, scale: int) -> np.ndarray:
    """Whole numbers: each component times ``scale``, rounded down."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(scale * flat).reshape(len(column), -1 if len(column) and len(flat) else 0)


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers.  No partial sum exceeds the
    product of the lengths, which tells how wide the numbers must be."""
    if not left.size or not right.size:
        return np.zeros((len(left), len(right)))
    most = np.linalg.norm(left, axis=1).max() * np.linalg.norm(right, axis=1).max()
    if most < 2**24:
        return left.astype(np.float32) @ right.astype(np.float32).T
    if most < 2**53:
        return left @ right.T
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(left) @ whole(right).T, 1 - 2**63, 2**63 - 1)


class Best:
    """The ``count`` best matches of each query so far.  Matches must be offered
    in the order of their ids: at equal scores the earlier one stays."""

    def __init__(self, queries: int, count: int):
        self.count = count
        self.scores, self.ids = np.zeros((queries, 0)), np.zeros((queries, 0), np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """``scores``: a row for each query, a column for each of ``ids``."""
        places = _best_places(scores, self.count)
        scores = np.hstack([self.scores, np.take_along_axis(scores, places, 1)])
        ids = np.hstack([self.ids, ids[places]])
        places = _best_places(scores, self.count)
        self.scores, self.ids = np.take_along_axis(scores, places, 1), np.take_along_axis(ids, places, 1)

    def least(self) -> np.ndarray:
        """The score that a further match of each query has to exceed."""
        full = self.scores.shape[1] == self.count
        return self.scores.min(1) if full else np.full(len(self.scores), NO_MATCH)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, score and id of every match."""
        query, place = np.nonzero(self.scores != NO_MATCH)
        return query, self.scores[query, place].astype(np.int64), self.ids[query, place]


def _best_places(scores: np.ndarray, count: int) -> np.ndarray:
    """Columns of the highest scores of each row, in ascending order; of equal
    scores the first ones."""
    if scores.shape[1] <= count:
        return np.broadcast_to(np.arange(scores.shape[1]), scores.shape)
    last = np.partition(scores, -count, axis=1)[:, -count, None]
    above, equal = scores > last, scores == last
    room = count - above.sum(1, keepdims=True)
    return np.nonzero(above | (equal & (equal.cumsum(1) <= room)))[1].reshape(len(scores), count)


def merged_best(found: DataFrame, keys: Sequence[str], count: int, parts: int) -> DataFrame:
    """The ``count`` best rows of all parts for each key, with their rank from 1.
    ``found``: keys, part, id, score.  Higher scores and then smaller ids come
    first.  No task gets more than 64 lists of a key at a time."""
    while True:
        parts = -(-parts // FAN_IN)
        best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "id"))), 1, count)
        lists = found.groupBy(*keys, F.floor(F.col("part") / FAN_IN).alias("part")).agg(best.alias("best"))
        found = lists.select(*keys, "part", F.posexplode("best").alias("place", "match")).select(
            *keys, "part", (F.col("place") + 1).alias("rank"), "match.id", (-F.col("match.minus")).alias("score")
        )
        if parts == 1:
            return found.drop("part")
