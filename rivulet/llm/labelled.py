"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(doc_id: str, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column, rows: int) -> DataFrame:
    """(doc_id, text, label) of at most ``rows`` labelled documents.

    ``usable`` says which rows of ``labels`` may be learnt from.  The sample
    is the first rows in the order of a hash of the id, so it is the same in
    every run.  Its ids are few enough to send to all tasks, and only the
    documents chosen are moved.
    """
    chosen = (
        labels.where(usable)
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(rows)
    )
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
