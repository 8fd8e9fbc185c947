"""Hashes of words and sequences in numpy, and a fixed-size filter of ids."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

class WordHashes(dict):
    """64-bit hashes of words, kept for the first million words."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < 1_000_000 and len(word) <= 64:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


WORD_HASHES = WordHashes()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values, so that sums and remainders of them look random."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


_FACTORS = mixed(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def sequence_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive values; none if too few.

    Runs are joined from runs of half the length, so the work grows with the
    logarithm of the length.  The values should be hashes themselves.
    """
    count = len(values) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total, done, runs, size = np.zeros(count, np.uint64), 0, values, 1
    while True:
        if length & size:
            total = total * _FACTORS[size.bit_length()] + runs[done : done + count]
            done += size
        if 2 * size > length:
            return mixed(total)
        runs = runs[:-size] * _FACTORS[-size.bit_length()] + runs[size:]
        size *= 2


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each run of ``width`` consecutive values; none if too few."""
    if len(values) < width:
        return values[:0]
    out, size = values, 1
    while size < width:
        step = min(size, width - size)
        out = np.minimum(out[: len(out) - step], out[step:])
        size += step
    return out


class IdFilter:
    """A bit for each remainder of 64-bit ids: tells most ids that are not in a
    set, and none that is, to be left out early.  Its size is fixed (2 MB); with
    very many ids it only lets more through, so an exact join must follow."""

    BITS = 24

    def __init__(self, ids: DataFrame):
        """``ids`` has one column of longs.  At most 2^18 rows come back."""
        value = F.col(ids.columns[0])
        place = value.bitwiseAND((1 << self.BITS) - 1)
        bits = (
            ids.groupBy(F.shiftright(place, 6).cast("int").alias("word"))
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))).alias("bits"))
            .collect()
        )
        self.words = np.zeros(1 << (self.BITS - 6), np.uint64)
        if bits:
            self.words[[r.word for r in bits]] = np.array([r.bits for r in bits], np.int64).view(np.uint64)

    def may_have(self, ids: np.ndarray) -> np.ndarray:
        """For each id (as unsigned) whether it may be in the set."""
        place = ids & np.uint64((1 << self.BITS) - 1)
        return (self.words[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
