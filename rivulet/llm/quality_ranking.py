"""Document quality by pairwise ranking.

A Bradley-Terry model says how likely one document is preferred to another:
the logistic function of the difference of their scores.  The scores are
linear in a few surface features of the whole text; they are fitted on pairs
of a good and a bad document, by logistic loss on the differences of their
features.  The cut between keeping and rejecting is a quantile of the scores.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.labelled import id_remainder
from rivulet.llm.lineage import saved
from rivulet.operators.ranks import values_at
from rivulet.session import ship_package

GOOD_SCORE = 0.7  # the score at the cut
MARKS = b"#*$%&|<>!"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
N_FEATURES = 10
GROUP = 256  # documents that are compared with each other
SCALE = 2**32  # scores are ranked as whole numbers of this part


def text_features(text: str | None) -> list[float]:
    """Length, marks, capitals, digits, immediate repeats, variety of words,
    punctuation, line breaks and word length of a whole text."""
    data = text.encode() if text else b""
    words = data.split()
    n_bytes, n_words, distinct = max(len(data), 1), max(len(words), 1), len(set(words))

    def count(characters: bytes) -> int:
        return len(data) - len(data.translate(None, characters))

    return [
        math.log1p(len(words)),
        count(MARKS) / n_words,
        count(CAPITALS) / n_bytes,
        count(DIGITS) / n_bytes,
        sum(map(eq, words, words[1:])) / n_words,
        distinct / n_words,
        math.log1p(distinct),
        count(b".,") / n_words,
        data.count(b"\n") / n_words,
        len(data) / n_words,
    ]


@dataclass
class RankingModel:
    """Scores documents between 0 and 1; the cut lies at ``GOOD_SCORE``."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float

    def terms(self, features: np.ndarray) -> np.ndarray:
        """Standardized features within four deviations, and their squares."""
        z = np.clip((features - self.centre) / self.spread, -4, 4)
        return np.hstack([z, z**2])

    def score(self, features: np.ndarray) -> np.ndarray:
        above = self.terms(features) @ self.weights - self.cut + math.log(GOOD_SCORE / (1 - GOOD_SCORE))
        return 1 / (1 + np.exp(-np.clip(above, -500, 500)))


def _matrix(rows: pa.ListScalar) -> np.ndarray:
    return rows.values.flatten().to_numpy().reshape(-1, N_FEATURES)


def _summed(groups: DataFrame, sums: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The total over all groups of ``sums(features of the good, of the bad)``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for good, bad in zip(batch.column("good"), batch.column("bad"), strict=True):
                own = sums(_matrix(good), _matrix(bad))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], ["total"])

    return np.sum([r.total for r in groups.mapInArrow(add, "total array<double>").collect()], axis=0)


def fit_ranking(described: DataFrame, penalty: float = 2e-4) -> RankingModel:
    """Fit by Newton steps on pairs of a good and a bad document.

    ``described`` has every document's ``label`` (1: good) and ``features``.  A
    hash deals the documents into groups of about ``GROUP``, and in each group
    every good one is compared with every bad one.  So all documents count, and
    the work grows with their number.  Tasks return only sums.

    The cut is the quantile of all scores at the share of bad documents.
    Without documents of both kinds there is nothing to prefer: every document
    then scores exactly ``GOOD_SCORE`` and is kept.
    """
    model = RankingModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(2 * N_FEATURES), 0.0)
    n_good, n_bad = described.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    if not n_good or not n_bad:
        return model
    group = F.pmod(F.xxhash64("doc_id", "features"), F.lit(-(-(n_good + n_bad) // GROUP)))
    sides = [F.collect_list(F.when(F.col("label") == label, F.col("features"))).alias(side) for side, label in (("good", 1), ("bad", 0))]
    groups = saved(described.groupBy(group.alias("group")).agg(*sides).drop("group"))

    n = n_good + n_bad
    model.centre = _summed(groups, lambda good, bad: good.sum(0) + bad.sum(0)) / n
    centre = model.centre
    model.spread = np.sqrt(_summed(groups, lambda good, bad: ((good - centre) ** 2).sum(0) + ((bad - centre) ** 2).sum(0)) / n) + 1e-6

    def slopes(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
        """Number of pairs, gradient and curvature of the loss."""
        better, worse = model.terms(good), model.terms(bad)
        missed = 1 / (1 + np.exp(np.clip((better @ model.weights)[:, None] - worse @ model.weights, -500, 500)))
        weight = missed * (1 - missed)
        mixed = better.T @ weight @ worse
        curvature = (better.T * weight.sum(1)) @ better + (worse.T * weight.sum(0)) @ worse - mixed - mixed.T
        return np.hstack([missed.size, missed.sum(1) @ better - missed.sum(0) @ worse, curvature.ravel()])

    for _ in range(30):
        pairs, *sums = _summed(groups, slopes)
        gradient = np.array(sums[: 2 * N_FEATURES]) / max(pairs, 1) - penalty * model.weights
        curvature = np.reshape(sums[2 * N_FEATURES :], (2 * N_FEATURES, -1)) / max(pairs, 1)
        step = np.linalg.solve(curvature + penalty * np.eye(2 * N_FEATURES), gradient)
        model.weights = model.weights + step
        if np.abs(step).max() < 1e-4:
            break

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for side in (*batch.column("good"), *batch.column("bad")):
                if len(side):
                    scores = model.terms(_matrix(side)) @ model.weights
                    yield pa.RecordBatch.from_arrays([pa.array(np.round(scores * SCALE).astype(np.int64))], ["score"])

    low, high = values_at(saved(groups.mapInArrow(place, "score long")), {"score": [n_bad, n_bad + 1]})["score"]
    model.cut = (low + high) / 2 / SCALE
    return model


def learn_quality(documents: DataFrame, labels: DataFrame, usable: Column) -> RankingModel:
    """Learn from all documents with a ``quality`` label (0 or 1) in the rows of
    ``labels`` that are ``usable``."""
    ship_package(documents.sparkSession)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = pa.array([text_features(t) for t in batch.column("text").to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), features], ["doc_id", "features"])

    # texts are described where they are, and only the features are moved
    doc_id = documents.schema["doc_id"]
    described = documents.select("doc_id", "text").mapInArrow(describe, T.StructType([doc_id, T.StructField("features", T.ArrayType(T.DoubleType()))]))
    known = labels.where(usable).select("doc_id", F.col("quality").cast("int").alias("label")).dropna().distinct()
    return fit_ranking(saved(described.join(known, "doc_id")))


def score_quality(df: DataFrame, model: RankingModel, text: str = "text", to: str = "quality_score") -> DataFrame:
    """``df`` with a score from 0 to 1 in column ``to``, higher for better texts.

    Null and empty texts are scored like any other.  Other columns and
    repeated rows stay; a column already named ``to`` is replaced.
    """
    ship_package(df.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = model.score(np.array([text_features(t) for t in batch.column(text).to_pylist()]))
                kept = [n for n in batch.schema.names if n != to]
                yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), pa.array(scores)], [*kept, to])

    rest = df.drop(to)
    return rest.mapInArrow(score, T.StructType([*rest.schema, T.StructField(to, T.DoubleType())]))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from three quarters of the labels;
    the last quarter is held out to measure the accuracy."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = learn_quality(documents, labels, id_remainder("doc_id", 4) != 2)
    scored = score_quality(documents, model, to="score")
    return scored.select(
        "doc_id",
        F.coalesce(id_remainder("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )
