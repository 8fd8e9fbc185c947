"""Byte strings that repeat anywhere in a corpus, found through suffix arrays.

Each shard of possibly repeated passages gets a suffix array of what may repeat,
with the lengths of common prefixes.  A scan with a stack walks the tree of common-prefix
intervals; an interval whose suffixes follow different bytes is a maximal
repeat, and all suffixes in it are its occurrences, not just neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.anchors import by_shard, covered, joined_contents, repeated_runs
from rivulet.llm.hashing import mixed, sequence_hashes
from rivulet.llm.suffixes import SuffixOrder
from rivulet.session import ship_package

WINDOW_BYTES = 400
GRAM_BYTES = 64

_SYMBOL_HASHES = mixed(np.arange(1, 258, dtype=np.uint64))


def text_bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode(), np.uint8)


def maximal_repeats(common: np.ndarray, before: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(length, first, last) of each maximal repeat among sorted suffixes, inner
    intervals before outer ones.

    ``common[i]`` is the common prefix of suffixes i-1 and i, with 0 for none
    that counts, and ``before[i]`` the symbol in front of suffix i, 0 if it has none.
    """
    differs = np.concatenate([[0], np.cumsum((before[1:] != before[:-1]) | (before[1:] == 0))]).tolist()
    stack = [(0, 0)]
    for i, length in enumerate([*common[1:].tolist(), 0], start=1):
        low = i - 1
        while length < stack[-1][0]:
            longer, low = stack.pop()
            if differs[i - 1] > differs[low]:
                yield longer, low, i - 1
        if length > stack[-1][0]:
            stack.append((length, low))


def sorted_suffixes(symbols: np.ndarray, suffixes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(suffixes, common prefixes with the one before): the part of a suffix
    array that can hold maximal repeats of ``window`` symbols or more.

    ``suffixes`` are the positions where a window starts.  Equal windows are
    brought together by hash.  Where all of them follow the same symbol, they
    repeat from further left as well and are left out.  Only what follows the
    other windows is sorted, so most of the text never is.
    """
    hashes = sequence_hashes(_SYMBOL_HASHES[symbols], window)[suffixes]
    order = np.argsort(hashes)
    suffixes, hashes = suffixes[order], hashes[order]
    starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    sizes = np.diff(np.append(starts, len(suffixes)))
    before = preceding(symbols, suffixes)
    least = np.minimum.reduceat(before, starts)
    chosen = (sizes > 1) & ((least == 0) | (least != np.maximum.reduceat(before, starts)))
    group = np.repeat(np.arange(len(starts)), sizes)[np.repeat(chosen, sizes)]
    suffixes = suffixes[np.repeat(chosen, sizes)]
    if not len(suffixes):
        return suffixes, suffixes

    # what follows the chosen windows, up to the separator, one after the other
    separators = np.flatnonzero(symbols == 0)
    of = np.searchsorted(separators, suffixes)
    first = separators + 1
    np.minimum.at(first, of, suffixes + window)
    length = separators + 1 - first
    skipped = first - (np.cumsum(length) - length)
    rest = symbols[np.repeat(skipped, length) + np.arange(length.sum())]
    follows = suffixes + window - skipped[of]
    tails = SuffixOrder(rest, int(length.max()))
    rank = np.empty(len(rest), np.int64)
    rank[tails.order] = np.arange(len(rest))

    order = np.lexsort((rank[follows], group))
    suffixes, group, follows = suffixes[order], group[order], follows[order]
    left = separators[of[order]] - suffixes - window
    common = np.zeros(len(suffixes), np.int64)
    inner = np.flatnonzero(group[1:] == group[:-1]) + 1
    common[inner] = window + tails.common(follows[inner - 1], follows[inner], np.minimum(left[inner - 1], left[inner]))
    return suffixes, common


def preceding(symbols: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    return np.where(suffixes > 0, symbols[suffixes - 1], 0)


def repeat_cover(symbols: np.ndarray, suffixes: np.ndarray, window: int) -> np.ndarray:
    """Whether each position lies in a repeated string of ``window`` symbols;
    ``suffixes`` are the positions where a window starts."""
    edges = np.zeros(len(symbols) + 1, np.int64)
    suffixes, common = sorted_suffixes(symbols, suffixes, window)
    if len(suffixes):
        length = np.zeros(len(suffixes), np.int64)
        following = list(range(1, len(suffixes) + 1))  # past the suffixes that have a length
        for longest, low, last in maximal_repeats(common, preceding(symbols, suffixes)):
            i = low
            while i <= last:
                if not length[i]:
                    length[i] = longest
                after = following[i]
                following[i] = max(after, last + 1)
                i = after
        np.add.at(edges, suffixes, 1)
        np.add.at(edges, suffixes + length, -1)
    return np.cumsum(edges[:-1]) > 0


def _repeats(shard: pa.Table) -> Iterator[tuple[int, int, int, bool]]:
    """Bytes of each content that lie in a repeated window."""
    flat, starts, sizes = joined_contents(shard, np.uint8)
    number = np.repeat(np.arange(len(starts)), sizes)
    within = np.arange(len(flat)) + number
    used = np.bincount(flat, minlength=256) > 0
    symbols = np.zeros(len(flat) + len(starts), np.int64)  # a separator after each content
    symbols[within] = np.cumsum(used)[flat]
    opens = np.arange(len(flat)) - starts[number] <= sizes[number] - WINDOW_BYTES
    cover = repeat_cover(symbols, within[opens], WINDOW_BYTES)
    starts = starts + np.arange(len(starts))
    for row, copies in enumerate(shard.column("n").to_pylist()):
        if copies > 1:  # a content with copies repeats as a whole
            yield row, 0, int(sizes[row]), False
            continue
        own = cover[starts[row] : starts[row] + sizes[row]]
        for start, stop in np.flatnonzero(np.diff(own, prepend=False, append=False)).reshape(-1, 2).tolist():
            yield row, start, stop, False


def remove_repeated_bytes(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each row of ``df``.

    ``kept`` holds the UTF-8 bytes of the text without each byte that lies in a
    string of 400 bytes which also starts anywhere else, in the same or another
    row; matches do not run across rows.  As cuts may fall inside a character,
    it is binary.  ``n_spans`` counts the cuts.  Ids are whole numbers or null.
    Null texts are empty.  Rows repeated as a whole repeat each other.
    """
    ship_package(df.sparkSession)
    source = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    found = by_shard(*repeated_runs(source, text_bytes, WINDOW_BYTES, GRAM_BYTES, within=True), 1, _repeats)
    found = found.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, cuts, kept = [], [], [], []
            for value, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                data = value.encode() if value else b""
                gone = covered(spans, len(data))
                ends = [0, *(at for span in gone for at in span), len(data)]
                kept.append(b"".join(data[ends[i] : ends[i + 1]] for i in range(0, len(ends), 2)))
                sizes.append(len(data))
                removed.append(len(data) - len(kept[-1]))
                cuts.append(len(gone))
            counts = [pa.array(c, pa.int64()) for c in (sizes, removed, cuts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
            )

    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    joined = source.join(found, same, "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_byte_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of every document repeat, and a digest of the rest."""
    cleaned = remove_repeated_bytes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
