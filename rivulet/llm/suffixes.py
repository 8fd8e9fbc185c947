"""Suffix orders and a compressed full-text index over sequences of numbers."""

from __future__ import annotations

import numpy as np


class SuffixOrder:
    """Positions of a sequence in the order of what follows them.

    The order is settled in steps: ranks by the first n symbols give ranks by
    the first 2n, or by more where several ranks fit into one number.  It looks
    ``depth`` symbols ahead, or a little more.  The ranks of every step are
    kept, so common prefixes can be measured.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        """``symbols`` are 0 or more; 0 separates sequences."""
        self.size, self.symbols = len(symbols), symbols
        bits = max(1, int(symbols.max(initial=0)).bit_length())
        length = max(1, min(62 // bits, depth))
        key = np.zeros(self.size, np.int64)
        for ahead in range(length):
            key <<= bits
            key[: self.size - ahead] |= symbols[ahead:]
        self.steps: list[tuple[int, np.ndarray]] = []
        while True:
            self.order = np.argsort(key)
            key = key[self.order]
            rank = np.zeros(self.size + 1, np.int32)
            rank[self.order] = np.cumsum(np.concatenate([[1], key[1:] != key[:-1]]))
            self.steps.append((length, rank))
            if length >= depth:
                break
            bits = int(rank.max()).bit_length()
            ranks = min(62 // bits, -(-depth // length))
            key = np.zeros(self.size, np.int64)
            for ahead in range(0, ranks * length, length):
                key <<= bits
                key[: max(0, self.size - ahead)] |= rank[ahead:-1]
            length *= ranks

    def agree(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        """Whether the ``length`` symbols from a and from b are the same."""
        size, rank = max((s for s in self.steps if s[0] <= length), key=lambda s: s[0])
        same = np.ones(len(a), bool)
        for ahead in [*range(0, length - size, size), length - size]:
            same &= rank[np.minimum(a + ahead, self.size)] == rank[np.minimum(b + ahead, self.size)]
        return same

    def common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Lengths of the common prefixes from a and from b, of ``most`` symbols."""
        total = np.zeros(len(a), np.int64)
        active = np.arange(len(a))
        longer = [size for size, _ in self.steps[1:]] + [2 * self.steps[-1][0]]
        jumps = [step for step, after in zip(self.steps, longer, strict=True) for _ in range(after // step[0] - 1)]
        while len(active):
            before = total[active]
            for size, rank in reversed(jumps):
                at_a, at_b = a[active] + total[active], b[active] + total[active]
                total[active] += size * (rank[np.minimum(at_a, self.size)] == rank[np.minimum(at_b, self.size)])
            grown = (total[active] - before >= self.steps[-1][0]) & (total[active] < most[active])
            active = active[grown]
        for _ in range(self.steps[0][0] - 1):  # what is shorter than the first step
            at_a, at_b = np.minimum(a + total, self.size - 1), np.minimum(b + total, self.size - 1)
            total += (total < most) & (self.symbols[at_a] == self.symbols[at_b])
        return np.minimum(total, most)


class BitRank:
    """A bit vector that counts its ones before a position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate([packed, np.zeros(8 + -len(packed) % 8, np.uint8)]).view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class FMIndex:
    """Backward search over the symbols that precede the sorted suffixes, which
    are stored in a wavelet tree (level by level, one bit of each symbol)."""

    def __init__(self, symbols: np.ndarray, depth: int):
        self.suffixes = SuffixOrder(symbols, depth)
        order = self.suffixes.order
        before = symbols[order - 1]
        counts = np.bincount(symbols, minlength=int(symbols.max(initial=0)) + 1)
        self.starts = np.concatenate([[0], np.cumsum(counts)])
        self.levels: list[tuple[int, int, BitRank]] = []
        for bit in reversed(range(max(1, (len(counts) - 1).bit_length()))):
            ones = (before >> bit & 1).astype(bool)
            self.levels.append((bit, len(before) - int(ones.sum()), BitRank(ones)))
            before = np.concatenate([before[~ones], before[ones]])
        self.first = self._descend(np.arange(len(counts)), np.zeros(len(counts), np.int64))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, zeros, ranks in self.levels:
            ones = ranks.ones(at)
            at = np.where(symbols >> bit & 1, zeros + ones, at - ones)
        return at

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that start with a symbol and then like those from low to high."""
        twice = np.concatenate([symbols, symbols])
        at = self.starts[twice] + self._descend(twice, np.concatenate([low, high])) - self.first[twice]
        return at[: len(symbols)], at[len(symbols) :]

    def groups(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """(group of each suffix, starts of the groups and the end): suffixes
        that agree in their first ``length`` symbols are one group."""
        order = self.suffixes.order
        fresh = np.concatenate([[True], ~self.suffixes.agree(order[:-1], order[1:], length)])
        return np.cumsum(fresh) - 1, np.append(np.flatnonzero(fresh), len(order))
