"""Groups of near-duplicate documents: an exact Jaccard join of shingle sets.

Two sets of at least 75 % similarity differ in few shingles.  If the universe
of shingles is cut into more segments than that, the sets agree on a whole
segment.  So every set is indexed by what it has in each segment; very short
sets are one segment, indexed with all neighbours that lack one shingle.  Which
segments are looked up is decided by cost: each set leaves out its most
frequent ones, as many as the bound allows, so passages that thousands of
documents share lead to no comparisons.  Sets that still meet are compared
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.components import connected_components
from rivulet.llm.hashing import WORD_HASHES, IdFilter, mixed
from rivulet.llm.lineage import saved
from rivulet.session import ship_package

SHINGLE_WORDS = 5
TILE = 2_048  # sets compared with each other at once

_PLACES = mixed(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct five-word shingles of a text, A-Z in lower
    case.  Fewer words make one shingle; a text without words has none."""
    ids = WORD_HASHES.of(text.encode().lower().split()) if text else np.zeros(0, np.uint64)
    length = min(SHINGLE_WORDS, len(ids))
    if not length:
        return ids
    count = len(ids) - length + 1
    total = np.full(count, length, np.uint64)
    for place in range(length):
        total += ids[place : place + count] * _PLACES[place]
    return np.unique(mixed(total))


def set_id(own: np.ndarray) -> int:
    """One number for a whole set of shingles."""
    return int(mixed(np.add.reduce(mixed(own ^ np.uint64(0x5851F42D4C957F2D)), keepdims=True) + np.uint64(len(own)))[0])


def largest_difference(size: int, most: int) -> int:
    """How many shingles a set of this size and one of up to ``most`` can differ
    in, if 100 times their intersection is at least 75 times their union."""
    return (size + min(4 * size // 3, most)) // 7


def signatures(own: np.ndarray) -> Iterator[tuple[np.ndarray, int, int]]:
    """(signatures, band, spare) of a set for each size band that it belongs to.

    Two linked sets share more signatures of a common band than either has to
    ``spare``.  Bands double in size; a set within 75 % of the next band also
    enters that one.  The number of segments leaves a wide margin for segments
    that stay empty.
    """
    size = len(own)
    tokens = mixed(own)
    start, stop, band = 1, 6, 0
    while start <= 4 * size // 3:
        if size < stop:
            if not band:
                whole = np.add.reduce(tokens, keepdims=True)
                yield mixed(np.concatenate([whole, whole - tokens])), band, 0
            else:
                segments = 4_096 if stop <= 96 else stop * 2 // 3 if stop <= 768 else stop * 5 // 11
                place = ((own >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
                first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
                content = np.add.reduceat(tokens, first) + place[first] * np.uint64(2 * band + 1)
                yield mixed(content + np.uint64(band)), band, max(0, len(first) - largest_difference(size, stop - 1) - 1)
        start, stop, band = stop, 2 * stop, band + 1


def _signature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each signature of each set that is new in this task."""
    seen: set[int] = set()
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            columns: list[list[np.ndarray]] = [[], [], [], []]
            for text in batch.column(0).slice(start, 500).to_pylist():
                own = shingles(text)
                key = set_id(own) if len(own) else 0
                if len(own) and key not in seen:
                    seen.add(key)
                    for found, band, spare in signatures(own):
                        for column, value in zip(columns, (found, key, band, spare), strict=True):
                            column.append(value if column is columns[0] else np.full(len(found), value, np.uint64))
            if columns[0]:
                values = [np.concatenate(c) for c in columns]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v.view(np.int64)) for v in values[:2]] + [pa.array(v.astype(np.int32)) for v in values[2:]],
                    ["signature", "set_id", "band", "spare"],
                )


def candidate_groups(texts: DataFrame) -> DataFrame:
    """(node, root): sets that may be linked, directly or through others."""
    rows = texts.mapInArrow(_signature_rows, "signature long, set_id long, band int, spare int")
    alike = Window.partitionBy("signature")
    shared = rows.select(
        "*", F.min("set_id").over(alike).alias("low"), F.max("set_id").over(alike).alias("high"), F.count("*").over(alike).alias("n")
    ).where("low < high")
    dearest = Window.partitionBy("set_id", "band").orderBy(F.desc("n"), "signature")
    looked_up = shared.withColumn("place", F.dense_rank().over(dearest)).where("place > spare").select("signature", "set_id")
    return connected_components(looked_up.select("set_id", F.min("set_id").over(alike).alias("other")))


def _links(table: pa.Table) -> pa.Table:
    """(set_id, other) links that connect what is linked within each group."""
    table = table.combine_chunks()
    groups, ids = (table.column(n).to_numpy() for n in ("root", "set_id"))
    lists = table.column("shingles").chunk(0)
    ends, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
    order = np.lexsort((ids, groups))
    fresh = np.concatenate([[True], (groups[order][1:] != groups[order][:-1]) | (ids[order][1:] != ids[order][:-1])])
    order = order[fresh]
    cuts = np.flatnonzero(np.diff(groups[order])) + 1
    links = []
    for members in np.split(order, cuts):
        if len(members) > 1:
            parents = link_sets([flat[ends[i] : ends[i + 1]] for i in members])
            links += [(ids[members[i]], ids[members[p]]) for i, p in enumerate(parents) if i != p]
    columns = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"set_id": columns[:, 0], "other": columns[:, 1]})


def link_sets(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the first one it is linked with, directly or through others.
    Intersections are counted for all pairs by products of 0/1 matrices, some rows
    at a time: with two tiles of sets, each matrix of all pairs takes much memory."""
    sizes = np.array([len(s) for s in sets])
    of = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = count[column] > 1
    number = np.cumsum(count > 1) - 1
    of, column = of[several], number[column[several]]
    order = np.argsort(column, kind="stable")
    of, column = of[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    blocks = [slice(start, start + 512) for start in range(0, len(sets), 512)]
    width = 1_024
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), min(width, int(column[-1]) + 1 - start)), np.float32)
        part[of[a:b], column[a:b] - start] = 1
        for rows in blocks:
            common[rows] += part[rows] @ part.T
    linked = np.zeros(common.shape, bool)
    for rows in blocks:
        linked[rows] = 100 * common[rows] >= 75 * (sizes[rows, None] + sizes[None, :] - common[rows])
    first = np.full(len(sets), -1)
    for i in range(len(sets)):
        if first[i] < 0:
            reached = np.zeros(len(sets), bool)
            edge = np.array([i])
            reached[i] = True
            while len(edge):
                new = linked[edge].any(axis=0) & ~reached
                reached |= new
                edge = np.flatnonzero(new)
            first[reached] = i
    return first


def group_near_duplicates(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``df``.

    Documents are linked when their sets of five-word shingles have a Jaccard
    similarity of 0.75 or more; ``component_id`` is the smallest id that links
    lead to, the row's own included.  Null texts and texts without words are
    linked with nothing.  Rows repeated as a whole each keep their row; a null
    id never becomes a ``component_id`` unless all rows of a group lack one.

    Sets that share a looked-up segment form groups.  Groups of up to 2,048
    sets are compared at once, larger ones in tiles, each pair of tiles in a
    task of its own.
    """
    ship_package(df.sparkSession)
    source = df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    groups = saved(candidate_groups(source.select("text")))
    roots = groups.select(F.col("root").alias("node"), "root").distinct()
    members = groups.union(roots)
    wanted = df.sparkSession.sparkContext.broadcast(IdFilter(members.select("node")))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                sets = [shingles(t) for t in part.column(1).to_pylist()]
                keys = np.array([set_id(s) if len(s) else 0 for s in sets], np.uint64)
                few = wanted.value.may_have(keys)
                kept = []
                for own, key, may in zip(sets, keys.tolist(), few.tolist(), strict=True):
                    kept.append(own.view(np.int64) if may and len(own) and key not in seen else None)
                    seen.add(key)
                columns = [pa.array([len(s) for s in sets], pa.int64()), pa.array(keys.view(np.int64)), pa.array(kept, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["doc_id", "n_shingles", "set_id", "shingles"])

    id_type = source.schema["doc_id"].dataType.simpleString()
    sets = saved(source.mapInArrow(describe, f"doc_id {id_type}, n_shingles long, set_id long, shingles array<long>"))

    sizes = members.groupBy("root").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    placed = members.join(sizes, "root").withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("with")
    pairs = placed.select(F.col("node").alias("set_id"), "root", "tiles", "tile", others).select(
        "set_id", "root", F.least("tile", "with").alias("a"), F.greatest("tile", "with").alias("b"), "tiles"
    )
    bundles = max(1, members.count() // TILE)  # small groups share a task
    bundle = F.when(F.col("tiles") > 1, F.col("root")).otherwise(F.pmod(F.xxhash64("root"), F.lit(bundles)))
    links = (
        sets.where("shingles is not null")
        .select("set_id", "shingles")
        .join(pairs, "set_id")
        .select(bundle.alias("bundle"), "a", "b", "root", "set_id", "shingles")
        .groupBy("bundle", "a", "b")
        .applyInArrow(_links, "set_id long, other long")
    )
    found = connected_components(links)
    rooted = sets.drop("shingles").join(found.withColumnRenamed("node", "set_id"), "set_id", "left")
    rooted = rooted.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("root", "set_id")).alias("root"))
    least = rooted.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return rooted.join(least, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("component_id")
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
