"""Exact nearest vectors by inner product.

Queries and rows meet in the cells of a grid.  There, tiles of both are
multiplied as matrices, each tile gives its best matches, and the lists of all
tiles and cells are merged.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.lineage import saved
from rivulet.llm.vector_grid import NO_MATCH, Best, compared_in_cells, inner_products, matrix, merged_best, usable_vectors
from rivulet.session import ship_package

TILE = 1024, 4096


def search_exactly(df: DataFrame, is_query: Column, count: int, scale: int, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the ``count`` rows with the highest scores
    for each row that ``is_query`` (of the column id) holds for, itself left out.

    Components are multiplied by ``scale`` and rounded down; a score is the
    integer inner product, ties go to smaller ids.  Rows without an id or with
    a null, infinite or undefined component take no part, and vectors of another
    length than the query's are no matches.  Of rows that share an id the one
    with the least vector counts.  Scores beyond 64 bits are set to the limit.
    """
    ship_package(df.sparkSession)

    def search(queries: pa.Table, rows: pa.Table) -> Iterable[np.ndarray]:
        rows = rows.sort_by("id")
        ids, row_vectors = rows["id"].to_numpy(), matrix(rows["vector"], scale)
        query_ids, query_vectors = queries["id"].to_numpy(), matrix(queries["vector"], scale)
        found = []
        for first in range(0, len(query_ids), TILE[0]):
            own_ids, own = query_ids[first : first + TILE[0]], query_vectors[first : first + TILE[0]]
            best = Best(len(own), count)
            for start in range(0, len(ids), TILE[1]):
                tile = ids[start : start + TILE[1]]
                scores = inner_products(own, row_vectors[start : start + TILE[1]])
                scores[own_ids[:, None] == tile] = NO_MATCH
                best.offer(scores, tile)
            query, score, match = best.found()
            found.append((own_ids[query], match, score))
        return map(np.concatenate, zip(*found))

    rows = saved(usable_vectors(df, vec_id, vector))
    found, parts = compared_in_cells(rows.where(is_query), rows, search, ["query_id", "id", "score"])
    return merged_best(found, ["query_id"], count, parts)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, in steps of 1/1024."""
    found = search_exactly(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("id") % 100 == 0, 10, 1024)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
