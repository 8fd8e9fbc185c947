"""Hard negatives for contrastive training, found through one-bit codes.

Every vector is rotated and reduced to the signs of its components; its length
and its alignment with that code are stored beside it.  The inner product of an
anchor with a code, counted from set bits, then gives an interval that the inner
product with the vector itself cannot leave: what lies outside the code has a
known length, and so a bounded effect (Cauchy-Schwarz).  Only vectors whose
interval reaches the scores in question are scored, with whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.lineage import saved
from rivulet.llm.vector_grid import NO_MATCH, Best, compared_in_cells, inner_products, matrix, merged_best, usable_vectors
from rivulet.session import ship_package

TILE = 256, 8192
QUERY_BITS = 4


def rotated(vectors: np.ndarray) -> np.ndarray:
    """The vectors, padded to a power of two of at least 64 components, after
    three rounds of fixed random signs and a Hadamard transform.  This keeps
    inner products and spreads every vector over all components."""
    width = max(64, 1 << max(0, vectors.shape[1] - 1).bit_length())
    out = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    signs = np.random.default_rng(7).choice([-1.0, 1.0], (3, width))
    for sign in signs:
        out, half = out * sign, 1
        while half < width:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(out), width)
            half *= 2
        out /= np.sqrt(width)
    return out


class Codes(NamedTuple):
    """One-bit codes, 64 to a word, with the lengths of the vectors and the
    cosines between each vector and its code."""

    words: np.ndarray
    norm: np.ndarray
    alignment: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Codes:
        turned = rotated(vectors)
        norm = np.linalg.norm(vectors, axis=1)
        alignment = np.abs(turned).sum(1) / np.maximum(norm, 1e-300) / np.sqrt(turned.shape[1])
        return cls(np.packbits(turned > 0, axis=1).view(np.uint64), norm, np.minimum(alignment, 1))

    def __getitem__(self, rows) -> Codes:
        return Codes(self.words[rows], self.norm[rows], self.alignment[rows])


class Estimator:
    """Intervals of the inner products of some anchors with coded vectors."""

    def __init__(self, anchors: np.ndarray):
        turned = rotated(anchors)
        self.width, self.norm = turned.shape[1], np.linalg.norm(anchors, axis=1)[:, None]
        self.low = turned.min(1, keepdims=True)
        self.step = np.maximum((turned.max(1, keepdims=True) - self.low) / (2**QUERY_BITS - 1), 1e-300)
        steps = np.rint((turned - self.low) / self.step)
        self.total = steps.sum(1, keepdims=True)
        self.lost = np.abs(turned - self.low - steps * self.step).sum(1, keepdims=True) / np.sqrt(self.width)
        bits = steps.astype(np.uint8)
        self.planes = [np.packbits(bits >> bit & 1, axis=1).view(np.uint64) for bit in range(QUERY_BITS)]

    def intervals(self, codes: Codes) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible inner product of each anchor and row."""
        common = np.zeros((len(self.norm), len(codes.norm)), np.int32)
        for word in range(self.width // 64):
            for bit, plane in enumerate(self.planes):
                common += np.bitwise_count(plane[:, word, None] & codes.words[:, word]).astype(np.int32) << bit
        ones = np.bitwise_count(codes.words).sum(1, dtype=np.int64)
        along = (self.low * (2 * ones - self.width) + self.step * (2 * common - self.total)) / np.sqrt(self.width)
        across = np.sqrt(np.maximum(self.norm**2 - np.maximum(np.abs(along) - self.lost, 0) ** 2, 0))
        middle = codes.norm * codes.alignment * along
        reach = codes.norm * (codes.alignment * self.lost + np.sqrt(1 - codes.alignment**2) * across)
        reach += 1e-6 * self.norm * codes.norm + 1e-6  # rounding
        return middle - reach, middle + reach


def _codes(rows: pa.Table) -> Codes:
    words = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint64).reshape(len(rows), -1)
    return Codes(words, rows["norm"].to_numpy(), rows["alignment"].to_numpy())


def with_codes(rows: DataFrame, scale: int) -> DataFrame:
    """Adds code, norm and alignment of each row's scaled ``vector``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            lengths = np.array([len(v) for v in table["vector"]], np.int64)
            for length in np.unique(lengths):
                part = table.filter(pa.array(lengths == length))
                codes = Codes.of(matrix(part["vector"], scale))
                part = part.append_column("code", pa.array([w.tobytes() for w in codes.words], pa.binary()))
                part = part.append_column("norm", pa.array(codes.norm)).append_column("alignment", pa.array(codes.alignment))
                yield from part.combine_chunks().to_batches()

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(encode, f"{columns}, code binary, norm double, alignment double")


def _scores(estimator: Estimator, anchors: np.ndarray, vectors: np.ndarray, codes: Codes, low: np.ndarray, high: np.ndarray):
    """Rows whose interval meets ``low`` to ``high`` for any anchor, and their
    scores; those of pairs that cannot be in that range are left out."""
    least, most = estimator.intervals(codes)
    possible = (most >= low[:, None]) & (least <= high[:, None])
    chosen = np.nonzero(possible.any(0))[0]
    scores = inner_products(anchors, vectors[chosen])
    scores[~possible[:, chosen]] = NO_MATCH
    return chosen, scores


def _nearest_alike(count: int, scale: int):
    """The best rows of each anchor's own label in one cell."""

    def search(anchors: pa.Table, rows: pa.Table) -> Iterable[np.ndarray]:
        order = [("label", "ascending"), ("id", "ascending")]
        anchors, rows = anchors.sort_by(order), rows.sort_by(order)
        labels, ids, vectors, codes = rows["label"].to_numpy(), rows["id"].to_numpy(), matrix(rows["vector"], scale), _codes(rows)
        own_labels, own_ids, own_vectors = anchors["label"].to_numpy(), anchors["id"].to_numpy(), matrix(anchors["vector"], scale)
        found = []
        for label in np.unique(own_labels):
            start, end = np.searchsorted(labels, [label, label + 1])
            first, last = np.searchsorted(own_labels, [label, label + 1])
            for at in range(first, last, TILE[0]):
                block = slice(at, min(at + TILE[0], last))
                estimator, best = Estimator(own_vectors[block]), Best(block.stop - at, count)
                for to in range(start, end, TILE[1]):
                    tile = slice(to, min(to + TILE[1], end))
                    no_limit = np.full(block.stop - at, np.inf)
                    chosen, scores = _scores(estimator, own_vectors[block], vectors[tile], codes[tile], best.least(), no_limit)
                    scores[own_ids[block, None] == ids[tile][chosen]] = NO_MATCH
                    best.offer(scores, ids[tile][chosen])
                query, score, match = best.found()
                found.append((own_ids[block][query], score, match))
        return map(np.concatenate, zip(*found))

    return search


def _in_band(count: int, scale: int, low: int, high: int):
    """The best rows of other labels for each positive of each anchor in one
    cell, with ``low`` to ``high`` percent of the positive's score."""

    def search(anchors: pa.Table, rows: pa.Table) -> Iterable[np.ndarray]:
        rows = rows.sort_by("id")
        labels, ids, vectors, codes = rows["label"].to_numpy(), rows["id"].to_numpy(), matrix(rows["vector"], scale), _codes(rows)
        own_labels, own_ids, own_vectors = anchors["label"].to_numpy(), anchors["id"].to_numpy(), matrix(anchors["vector"], scale)
        positives = anchors["positives"].to_pylist()
        most = max(map(len, positives), default=0)
        # whole-number limits of each positive's band; missing positives have an empty one
        bands = np.array([[(-(-p["score"] * low // 100), p["score"] * high // 100) for p in own] + [(np.inf, -np.inf)] * (most - len(own)) for own in positives], np.float64)
        found = []
        for at in range(0, len(own_ids), TILE[0]):
            block = slice(at, min(at + TILE[0], len(own_ids)))
            estimator, band = Estimator(own_vectors[block]), bands[block]
            best = [Best(block.stop - at, count) for _ in range(most)]
            for to in range(0, len(ids), TILE[1]):
                tile = slice(to, to + TILE[1])
                wanted = np.array([np.maximum(band[:, p, 0], b.least()) for p, b in enumerate(best)]).min(0)
                chosen, scores = _scores(estimator, own_vectors[block], vectors[tile], codes[tile], wanted, band[:, :, 1].max(1))
                scores[own_labels[block, None] == labels[tile][chosen]] = NO_MATCH
                for p, b in enumerate(best):
                    fits = (scores >= band[:, p, :1]) & (scores <= band[:, p, 1:])
                    b.offer(np.where(fits, scores, NO_MATCH), ids[tile][chosen])
            for p, b in enumerate(best):
                query, score, match = b.found()
                pairs = [positives[at + q][p] for q in query]
                found.append((own_ids[block][query], score, match, np.array([x["id"] for x in pairs], np.int64), np.array([x["score"] for x in pairs], np.int64)))
        return map(np.concatenate, zip(*found))

    return search


def mine_hard_negatives(
    df: DataFrame, is_anchor: Column, scale: int, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
    vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Anchors are the rows that ``is_anchor`` (of the column id) holds for.  Their
    positives are the nearest other rows of the same label; for each of these,
    the nearest rows of other labels are returned whose score lies between
    ``low`` and ``high`` percent of the positive's.  Components are multiplied
    by ``scale`` and rounded down; a score is the integer inner product, and
    ties go to smaller ids.

    Rows without id or label or with a null, infinite or undefined component
    take no part; vectors of different lengths never meet.  Of rows that share
    an id the one with the least vector counts.  An anchor without positives, or
    a positive without fitting negatives, gives no row.
    """
    ship_package(df.sparkSession)
    labelled = df.where(F.col(label).isNotNull()).withColumn("label", F.col(label).cast("long"))
    rows = saved(with_codes(usable_vectors(labelled, vec_id, vector, "label"), scale))
    anchors = rows.where(is_anchor)
    found, parts = compared_in_cells(anchors, rows, _nearest_alike(positives, scale), ["anchor_id", "score", "id"])
    nearest = merged_best(found, ["anchor_id"], positives, parts).groupBy(F.col("anchor_id").alias("id"))
    nearest = nearest.agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("positives"))
    names = ["anchor_id", "score", "id", "positive_id", "positive_score"]
    found, parts = compared_in_cells(saved(anchors.join(nearest, "id")), rows, _in_band(negatives, scale, low, high), names)
    best = merged_best(found, ["anchor_id", "positive_id", "positive_score"], negatives, parts)
    return best.select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three hard negatives for each of the five positives of every fiftieth
    vector, in steps of 1/256.  To have wrongly labelled rows among them, as
    scraped labels do, every seventh vector takes the next of the ten labels."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(rows.withColumn("label", moved), F.col("id") % 50 == 0, 256)
