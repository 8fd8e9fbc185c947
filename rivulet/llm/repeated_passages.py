"""Passages that repeat across documents, removed from all but the first.

Documents are compared through full-text indexes, one for each shard of
possibly repeated passages.  Every passage streams through its shard's index
from right to left; backward search keeps track of where its last fifty words
occur, and the smallest document among these places decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.anchors import by_shard, covered, joined_contents, repeated_runs
from rivulet.llm.hashing import WORD_HASHES
from rivulet.llm.suffixes import FMIndex
from rivulet.session import ship_package

WINDOW_WORDS = 50
GRAM_WORDS = 8


def word_numbers(text: str) -> np.ndarray:
    """A 64-bit number for each word between ASCII white space."""
    return WORD_HASHES.of(text.encode().split())


def first_documents(index: FMIndex, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray, owners: np.ndarray, window: int) -> np.ndarray:
    """For each position, the smallest owner of any place where the next
    ``window`` symbols occur; the largest number where no window starts.

    All passages are searched side by side, from their last symbol on.
    """
    least = np.full(len(symbols), np.iinfo(np.int64).max)
    shorter, edges = index.groups(window - 1)
    group, firsts = index.groups(window)
    smallest = np.minimum.reduceat(owners[index.suffixes.order], firsts[:-1])
    order = np.argsort(-sizes, kind="stable")
    at, left = (starts + sizes)[order], sizes[order]
    low, high = np.zeros(len(order), np.int64), np.full(len(order), len(symbols))
    for step in range(1, int(sizes.max()) + 1):
        active = int(np.searchsorted(-left, -step, side="right"))
        low, high = low[:active], high[:active]
        if step > window:  # forget the last symbol: all that agree in one less
            of = shorter[low]
            low, high = edges[of], edges[of + 1]
        place = at[:active] - step
        low, high = index.extend(symbols[place], low, high)
        if step >= window:
            least[place] = smallest[group[low]]
    return least


def _repeats(shard: pa.Table) -> Iterator[tuple[int, int, int, bool]]:
    """Words of each content that a smaller document has in the same fifty
    words; later documents with the same content repeat all of it."""
    flat, starts, sizes = joined_contents(shard, np.uint64)
    owner = shard.column("first_id").to_numpy()
    _, symbols = np.unique(flat, return_inverse=True)
    parted = np.zeros(len(flat) + len(starts), np.int64)  # a separator after each content
    number = np.repeat(np.arange(len(starts)), sizes)
    parted[np.arange(len(flat)) + number] = symbols + 1
    owners = np.full(len(parted), np.iinfo(np.int64).max)
    owners[np.arange(len(flat)) + number] = owner[number]
    starts = starts + np.arange(len(starts))
    least = first_documents(FMIndex(parted, WINDOW_WORDS), parted, starts, sizes, owners, WINDOW_WORDS)
    for row, (document, copies) in enumerate(zip(owner.tolist(), shard.column("n").to_pylist(), strict=True)):
        if copies > 1:
            yield row, 0, int(sizes[row]), True
        repeated = least[starts[row] : starts[row] + sizes[row] - WINDOW_WORDS + 1] < document
        if repeated.any():
            turns = np.flatnonzero(np.diff(repeated, prepend=False, append=False))
            for start, stop in turns.reshape(-1, 2).tolist():
                yield row, start, stop + WINDOW_WORDS - 1, False


def remove_repeated_passages(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for each row of ``df``.

    ``kept`` is the text without each word that lies in fifty consecutive words
    which also stand in a document with a smaller id; its words are joined by
    single spaces.  Ids are whole numbers; rows without an id neither lose
    words nor make others lose them.  Null texts have no words.  Rows repeated
    as a whole each keep their row, and do not count as repeats of each other.
    """
    ship_package(df.sparkSession)
    source = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    places, contents = repeated_runs(source.where("doc_id is not null"), word_numbers, WINDOW_WORDS, GRAM_WORDS, within=False)
    spans = by_shard(places, contents, 8, _repeats)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for value, found in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                words = value.encode().split() if value else []
                counts.append(len(words))
                gone = covered(found, len(words))
                for start, stop in reversed(gone):
                    del words[start:stop]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode())
            columns = [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_removed", "kept"])

    joined = source.join(spans, ["doc_id", "text_hash"], "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat earlier ones, and a digest of the rest."""
    cleaned = remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
