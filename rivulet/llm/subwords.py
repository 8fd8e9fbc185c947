"""Merge-type subword segmentation: the piece model and its merge agenda.

A piece model lists pieces with scores.  A text starts as single characters;
the adjacent pair whose joined piece scores best is merged again and again
until no adjacent pair forms a piece.  The agenda is a heap and the symbols
are a linked list, so a segment of n characters costs O(n log n).

No piece runs across certain boundaries (a letter followed by a space, for
example), so a text falls into short segments that merge independently and
repeat often; their results are kept in a bounded cache.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = "▁"  # how piece models write a space

_KEPT: dict[str, tuple[tuple, object]] = {}


class PieceModel:
    """Pieces, their scores and ids, read from a SentencePiece model file."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.ids: dict[str, int] = {}
        self.cost: dict[str, float] = {}
        self.byte_ids: list[int] = [0] * 256
        self.surface: list[bytes] = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            surface = b""
            if model.is_byte(i):
                value = int(piece[1:-1], 16)
                self.byte_ids[value] = i
                surface = bytes([value])
            elif not (model.is_unknown(i) or model.is_control(i) or model.is_unused(i)):
                self.ids[piece] = i
                self.cost[piece] = -model.get_score(i)
                surface = piece.replace(SPACE, " ").encode()
            self.surface.append(surface)
        self.segment_pattern = self._segment_pattern()
        self.digest = hashlib.sha256(repr((self.surface, self.ids, self.cost)).encode()).digest()

    def _segment_pattern(self) -> str:
        """A pattern whose matches tile any text and never cut through a
        possible piece: runs of letters, or of other characters, with the
        spaces before them.  Letters that some piece joins to marks count as
        marks.  Falls back to space-separated words if the pieces disagree.
        The character that stands for a space is a segment of its own."""
        inner = [piece.lstrip(SPACE) for piece in self.ids]
        joined = re.compile(r"[^\W\d_](?=[\W\d_])|(?<=[\W\d_])[^\W\d_]")
        odd = "".join(sorted({c for piece in inner for c in joined.findall(piece)}))
        letter = rf"[^\W\d_{re.escape(odd)}]"
        marks = rf"(?:[^\w {SPACE}]|[\d_{re.escape(odd)}])"
        pattern = rf" *{letter}+| *{marks}+| +"
        whole = re.compile(pattern)
        if all(whole.fullmatch(piece.replace(SPACE, " ")) for piece in self.ids):
            if not any("\n" in piece for piece in self.ids):
                pattern = rf" *{letter}+|\n| *(?:(?!\n){marks})+| +"
            return f"{pattern}|{SPACE}"
        return f" *[^ {SPACE}]+| +|{SPACE}"

    def merge(self, segment: str, skipped: Iterator[bool] | None = None) -> list[str]:
        """The symbols left of a segment when no candidate merge remains.

        ``skipped`` says of each candidate that reaches the top of the agenda, one
        after the other, whether it is turned down.
        """
        symbols = list(segment.replace(" ", SPACE))
        n = len(symbols)
        cost = self.cost.get
        agenda = []
        for i, pair in enumerate(map(add, symbols, symbols[1:])):
            if (c := cost(pair)) is not None:
                agenda.append((c, i, i + 1, pair))
        if not agenda:
            return symbols
        heapify(agenda)
        before = list(range(-1, n - 1))
        after = list(range(1, n + 1))
        symbols.append(SPACE + SPACE + "\n")  # a neighbour that nothing merges with
        while agenda:
            _, i, j, piece = heappop(agenda)
            if after[i] != j or symbols[i] + symbols[j] != piece:
                continue  # one of the two symbols has merged meanwhile
            if skipped is not None and next(skipped):
                continue
            symbols[i], symbols[j] = piece, ""
            k = after[i] = after[j]
            after[j] = -1
            if k < n:
                before[k] = i
            following = piece + symbols[k]
            if (c := cost(following)) is not None:
                heappush(agenda, (c, i, k, following))
            h = before[i]
            if h >= 0:
                preceding = symbols[h] + piece
                if (c := cost(preceding)) is not None:
                    heappush(agenda, (c, h, i, preceding))
        symbols.pop()
        return [symbol for symbol in symbols if symbol]

    def keep(self, kind: str, make: Callable[[], object], *settings: object) -> object:
        """What ``make`` returns, made once in each worker process and used by all
        tasks that run there with the same pieces and ``settings``.  Others replace
        it, so a process that serves many jobs holds one of each kind."""
        version = (self.digest, *settings)
        if kind not in _KEPT or _KEPT[kind][0] != version:
            _KEPT.pop(kind, None)
            _KEPT[kind] = version, make()
        return _KEPT[kind][1]

    def count(self, segment: str) -> int:
        """Tokens of a segment: its characters less the merges done; a
        character without a piece counts as its UTF-8 bytes."""
        return sum(1 if s in self.ids else len(s.encode()) for s in self.merge(segment))

    def encode(self, segment: str, skipped: Iterator[bool] | None = None) -> list[int]:
        """Piece ids of a segment; characters without a piece become bytes."""
        out: list[int] = []
        for symbol in self.merge(segment, skipped):
            piece = self.ids.get(symbol)
            if piece is None:
                out.extend(self.byte_ids[b] for b in symbol.encode())
            else:
                out.append(piece)
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids, without the space that encoding puts first."""
        surface = self.surface
        return b"".join([surface[i] for i in ids])[1:].decode("utf-8", "replace")

    def decode_all(self, lists: pa.ListArray) -> list[str]:
        """The text of each list of piece ids; null lists are empty."""
        surface = self.keep("surfaces", lambda: np.array(self.surface, object))
        ids = surface[lists.flatten().to_numpy()].tolist()
        ends = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())).tolist()
        return [b"".join(ids[start:end])[1:].decode("utf-8", "replace") for start, end in zip(ends, ends[1:])]


class BatchMerger:
    """Merges many segments at once, with the same outcome as ``PieceModel.merge``.

    Each segment is a row of symbols (piece id + 1, and 0 around it) that are
    linked to their neighbours.  In every round each row takes its best pair, the
    leftmost of equal ones, as the agenda would.
    """

    LONGEST, ROWS = 64, 1 << 12
    NONE = np.int32(2**31 - 1)

    def __init__(self, model: PieceModel):
        ids = model.ids
        self.of_character = np.zeros(0x110000, np.int32)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.of_character[ord(piece)] = i + 1
        self.of_character[ord(" ")] = self.of_character[ord(SPACE)]
        pairs = (
            (ids[piece[:cut]] + 1 << 32 | ids[piece[cut:]] + 1, i + 1, model.cost[piece])
            for piece, i in ids.items()
            for cut in range(1, len(piece))
            if piece[:cut] in ids and piece[cut:] in ids
        )
        table = np.sort(np.fromiter(pairs, [("key", np.int64), ("joined", np.int32), ("cost", np.float64)]), order="key")
        self.keys = np.append(table["key"], 2**63 - 1)
        self.joined = np.append(table["joined"], np.int32(0))
        self.ranks = np.append(np.unique(table["cost"], return_inverse=True)[1].astype(np.int32), self.NONE)

    def known(self, segments: list[str]) -> np.ndarray:
        """Which segments can be merged here: they are not too long, and each of
        their characters is a piece."""
        sizes = np.fromiter(map(len, segments), np.int64, len(segments))
        missing = np.append(0, np.cumsum(self._symbols(segments) == 0))
        ends = np.cumsum(sizes)
        return (sizes <= self.LONGEST) & (missing[ends] == missing[ends - sizes])

    def _symbols(self, segments: list[str]) -> np.ndarray:
        return self.of_character[np.frombuffer("".join(segments).encode("utf-32-le"), np.uint32)]

    def encode(self, segments: list[str], skipped: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(piece ids of all segments, how many each has, how many candidates each
        had).  ``skipped`` has a row for each segment and says of its candidates,
        one after the other, whether they are turned down."""
        count = len(segments)
        sizes = np.fromiter(map(len, segments), np.int64, count)
        width = int(sizes.max(initial=0)) + 2
        column = np.arange(width)
        symbols = np.zeros((count, width), np.int32)
        symbols[(column > 0) & (column <= sizes[:, None])] = self._symbols(segments)
        ranks, joined = np.full((count, width), self.NONE), np.zeros((count, width), np.int32)
        ranks[:, :-1], joined[:, :-1] = self._pairs(symbols[:, :-1], symbols[:, 1:])
        before, after = (np.tile((column + step).astype(np.int32), count) for step in (-1, 1))
        flat, flat_ranks, flat_joined = symbols.reshape(-1), ranks.reshape(-1), joined.reshape(-1)
        candidates, rows, number = np.zeros(count, np.int32), np.arange(count), 0
        while len(rows):
            at = ranks[rows].argmin(1) + rows * width
            going = flat_ranks[at] != self.NONE
            rows, at = rows[going], at[going]
            candidates[rows] += 1
            merged, start = at, rows * width
            if number < skipped.shape[1]:
                down = skipped[rows, number]
                flat_ranks[at[down]] = self.NONE
                merged, start = at[~down], start[~down]
            gone = start + after[merged]
            following, preceding = after[gone], start + before[merged]
            flat[merged], flat[gone] = flat_joined[merged], 0
            flat_ranks[gone] = self.NONE
            after[merged], before[start + following] = following, merged - start
            flat_ranks[merged], flat_joined[merged] = self._pairs(flat[merged], flat[start + following])
            flat_ranks[preceding], flat_joined[preceding] = self._pairs(flat[preceding], flat[merged])
            number += 1
        left = symbols > 0
        return symbols[left] - 1, left.sum(1), candidates

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(rank, joined symbol) of pairs of symbols; those that form no piece come last."""
        key = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.keys, key)
        at[self.keys[at] != key] = -1
        return self.ranks[at], self.joined[at]


class SegmentCache(dict):
    """Results by segment, computed at first use.  Only the first
    ``most_entries`` segments of ordinary length are kept, which bounds the
    memory; frequent segments are met early."""

    LONGEST = 64

    def __init__(self, compute: Callable[[str], object], most_entries: int):
        super().__init__()
        self.compute = compute
        self.most_entries = most_entries

    def __missing__(self, segment: str):
        value = self.compute(segment)
        if len(self) < self.most_entries and len(segment) <= self.LONGEST:
            self[segment] = value
        return value
