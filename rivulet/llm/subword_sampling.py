"""Varied subword encodings of documents that decode to the same text.

Merges run through the agenda of ``subwords``; a set share of the candidates is
turned down when they reach its top, drawn anew for every occurrence of a word.
A word thus falls into different pieces in different places, as a regularizer
for training, while decoding always gives the text back.  All draws derive from
the seed, the document and the word's place, so a task that runs again gives the
same pieces.

Candidates are numbered in the order in which they reach the top.  What a word
falls into depends only on the numbers turned down.  Each such outcome is a
numbered state, whose pieces lie in one flat array, and the next number turned
down leads from a state to another.  So the words of many texts are looked up at
once, and merges only run for states that were not met before.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.hashing import mixed
from rivulet.llm.subwords import SPACE, BatchMerger, PieceModel
from rivulet.session import ship_package

_STEP = np.uint64(0x9E3779B97F4A7C15)
CHUNK_CHARACTERS = 500_000


class Outcomes:
    """Numbered states: the pieces of a segment when some candidates are turned
    down.  ``table`` has a row for each: the state before its last candidate was
    turned down (-1: none was), that candidate's number (or the segment's), how
    many candidates there were, and where its pieces start and how many they are."""

    MOST, MOST_PIECES, SLOTS = 1 << 18, 1 << 21, 1 << 20

    def __init__(self, model: PieceModel):
        self.model = model
        self.merger = model.keep("merger", lambda: BatchMerger(model))
        self.segments: list[str] = []
        self.plain: dict[str, int] = {}
        self.table, self.size = np.zeros((1 << 12, 5), np.int32), 0
        self.pieces, self.used = np.zeros(1 << 16, np.int32), 0
        self.keys, self.targets = np.zeros(self.SLOTS, np.uint64), np.zeros(self.SLOTS, np.int32)

    def full(self) -> bool:
        return self.size > self.MOST or self.used > self.MOST_PIECES

    def add(self, segment: str, skips, before: int, last: int) -> int:
        """A new state: ``segment`` without the candidates numbered ``skips``."""
        if segment == SPACE:  # the character itself, not a space: spelled in bytes
            ids, candidates = [self.model.byte_ids[b] for b in segment.encode()], 0
        else:
            numbers = count()
            ids = self.model.encode(segment, map(skips.__contains__, numbers))
            candidates = next(numbers)
        return int(self._store(np.array(ids, np.int32), np.array([len(ids)]), before, last, candidates)[0])

    def _store(self, ids: np.ndarray, sizes: np.ndarray, before, last, candidates) -> np.ndarray:
        """New states with ``sizes`` of the pieces ``ids`` each."""
        while self.used + len(ids) > len(self.pieces):
            self.pieces = np.append(self.pieces, np.zeros_like(self.pieces))
        while self.size + len(sizes) > len(self.table):
            self.table = np.append(self.table, np.zeros_like(self.table), 0)
        self.pieces[self.used : self.used + len(ids)] = ids
        states = np.arange(self.size, self.size + len(sizes))
        starts = self.used + np.cumsum(sizes) - sizes
        for column, values in enumerate((before, last, candidates, starts, sizes)):
            self.table[states, column] = values
        self.used, self.size = self.used + len(ids), self.size + len(sizes)
        return states

    def _add_all(self, segments: list[str], skips: np.ndarray, before: np.ndarray, last: np.ndarray) -> np.ndarray:
        """New states of many segments; ``skips`` has a row for each, which marks
        the candidates to turn down."""
        states = np.zeros(len(segments), np.int64)
        known = self.merger.known(segments)
        known &= np.fromiter((segment != SPACE for segment in segments), bool, len(segments))
        for i in np.flatnonzero(~known).tolist():
            states[i] = self.add(segments[i], set(np.flatnonzero(skips[i]).tolist()), before[i], last[i])
        sizes = np.fromiter(map(len, segments), np.int64, len(segments))
        rows = np.flatnonzero(known)
        rows = rows[np.argsort(sizes[rows], kind="stable")]  # rows of like length leave little room unused
        for start in range(0, len(rows), BatchMerger.ROWS):
            some = rows[start : start + BatchMerger.ROWS]
            ids, counts, candidates = self.merger.encode([segments[i] for i in some.tolist()], skips[some])
            states[some] = self._store(ids, counts, before[some], last[some], candidates)
        return states

    def of(self, segments: list[str]) -> np.ndarray:
        """The states of segments without anything turned down."""
        new = list(set(segments).difference(self.plain))
        if new:
            numbers = np.arange(len(self.segments), len(self.segments) + len(new))
            self.segments += new
            states = self._add_all(new, np.zeros((len(new), 0), bool), np.full(len(new), -1), numbers)
            self.plain.update(zip(new, states.tolist()))
        return np.fromiter(map(self.plain.__getitem__, segments), np.int64, len(segments))

    def after(self, states: np.ndarray, skips: np.ndarray) -> np.ndarray:
        """The states that follow when the candidates ``skips`` are turned down, too."""
        keys = (states.astype(np.uint64) + np.uint64(1) << np.uint64(32)) + skips.astype(np.uint64)
        found = self._find(keys)
        new = np.flatnonzero(found < 0)
        if len(new):
            unseen, first, place = np.unique(keys[new], return_index=True, return_inverse=True)
            made = self._follow(states[new[first]], skips[new[first]])
            while 2 * self.size > len(self.keys):  # many turned down in one chunk
                filled = self.keys > 0
                keys, targets = self.keys[filled], self.targets[filled]
                self.keys, self.targets = np.zeros(2 * len(self.keys), np.uint64), np.zeros(2 * len(self.keys), np.int32)
                self._insert(keys, targets)
            self._insert(unseen, made)
            found[new] = made[place]
        return found

    def _insert(self, keys: np.ndarray, states: np.ndarray) -> None:
        places = len(self.keys)
        for key, state, slot in zip(keys, states, (mixed(keys) & np.uint64(places - 1)).tolist()):
            while self.keys[slot]:
                slot = (slot + 1) % places
            self.keys[slot], self.targets[slot] = key, state

    def _follow(self, states: np.ndarray, skips: np.ndarray) -> np.ndarray:
        down = np.zeros((len(states), int(skips.max()) + 1), bool)  # earlier ones have lower numbers
        rows, at = np.arange(len(states)), states.copy()
        down[rows, skips] = True
        while len(rows := rows[self.table[at[rows], 0] >= 0]):
            down[rows, self.table[at[rows], 1]] = True
            at[rows] = self.table[at[rows], 0]
        return self._add_all([self.segments[i] for i in self.table[at, 1].tolist()], down, states, skips)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Target (-1: none) of each key, in a table with open places."""
        slots = (mixed(keys) & np.uint64(len(self.keys) - 1)).astype(np.int64)
        going = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] != 0))
        while len(going):
            slots[going] = (slots[going] + 1) % len(self.keys)
            own = self.keys[slots[going]]
            going = going[(own != keys[going]) & (own != 0)]
        return np.where(self.keys[slots] == keys, self.targets[slots].astype(np.int64), -1)


class SampledSegments:
    """Encodes the segments of texts, with merges turned down at random."""

    LONGEST = 64  # characters of a segment whose outcomes are worth keeping

    def __init__(self, model: PieceModel, dropout: float):
        self.model = model
        self.dropout = dropout
        self.outcomes = Outcomes(model)

    def _gaps(self, draws: np.ndarray) -> np.ndarray:
        """How many candidates pass before the next one is turned down."""
        uniform = ((draws >> np.uint64(11)).astype(np.float64) + 1) / 2**53
        return np.minimum(np.log(uniform) / np.log1p(-self.dropout), 2**30).astype(np.int64)

    def encode(self, segments: list[str], draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all segments, and how many each has; ``draws`` holds a
        random number for each."""
        if self.outcomes.full():  # start over: frequent words are soon met again
            self.outcomes = Outcomes(self.model)
        outcomes = self.outcomes
        states = outcomes.of(segments)
        if self.dropout:
            skips = self._gaps(draws)
            places = np.flatnonzero(skips < outcomes.table[states, 2])
            long = np.fromiter((len(segments[i]) > self.LONGEST for i in places), bool, len(places))
            for i in places[long]:
                states[i] = outcomes.add(segments[i], self._all_skips(len(segments[i]), skips[i], draws[i]), -1, -1)
            places = places[~long]
            draws, skips = draws[places], skips[places]
            while len(places):
                states[places] = outcomes.after(states[places], skips)
                draws = mixed(draws + _STEP)
                skips = skips + 1 + self._gaps(draws)
                more = skips < outcomes.table[states[places], 2]
                places, draws, skips = places[more], draws[more], skips[more]
        starts, sizes = outcomes.table[states, 3].astype(np.int64), outcomes.table[states, 4].astype(np.int64)
        return outcomes.pieces[spread(starts, sizes)], sizes

    def _all_skips(self, length: int, first: int, draw: np.uint64) -> frozenset[int]:
        """All candidates of a long segment to turn down, from the first one on."""
        # a merge adds two candidates at most, so there are never more than these
        more = mixed(draw + np.arange(1, 3 * length + 1, dtype=np.uint64) * _STEP)
        skips = first + np.cumsum(np.concatenate([[0], 1 + self._gaps(more)]))
        return frozenset(skips[skips < 3 * length].tolist())


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places from each start on, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _chunks(texts: list[str | None]) -> Iterator[list[tuple[int, str]]]:
    """(text number, part) of all texts, in lists of a bounded length.  Long texts
    are cut before a space that follows another character, where a segment ends."""
    chunk, size = [], 0
    for number, text in enumerate(texts):
        text, start = " " + text if text else "", 0
        while start < len(text):
            end = len(text)
            if end - start > 2 * CHUNK_CHARACTERS:
                cut = re.compile(r"(?<! ) ").search(text, start + CHUNK_CHARACTERS)
                end = cut.start() if cut else end
            chunk.append((number, text[start:end]))
            size, start = size + end - start, end
            if size >= CHUNK_CHARACTERS:
                yield chunk
                chunk, size = [], 0
    if chunk:
        yield chunk


def in_parts(batches: Iterator[pa.RecordBatch], most: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``most`` rows, so that few texts are unpacked at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, most):
            yield batch.slice(start, most)


def encode_documents(
    df: DataFrame,
    model_path: str,
    dropout: float = 0.1,
    seed: int = 17,
    doc_id: str = "doc_id",
    text: str = "text",
    to: str = "piece_ids",
) -> DataFrame:
    """``df`` with the pieces of ``text`` as an array of ids in column ``to``.

    ``dropout`` is the share of candidate merges turned down (0 gives the
    model's own segmentation), drawn anew for each occurrence of a word from the
    seed, the document's id and text, and the word's place.  Only rows with the
    same id and text have the same pieces.  Null and empty texts have none.  All
    other columns and repeated rows stay; a column already named ``to`` is
    replaced.
    """
    if not 0 <= dropout < 1:
        raise ValueError("dropout must be at least 0 and less than 1")
    spark = df.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(PieceModel(model_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        segments = re.compile(model.segment_pattern).findall
        sampled = model.keep("sampled", lambda: SampledSegments(model, dropout), dropout)
        for batch in in_parts(batches):
            owners, texts = batch.column(doc_id).to_pylist(), batch.column(text).to_pylist()
            keys = np.array([xxhash.xxh3_64_intdigest(f"{seed}:{own}:{value}".encode()) for own, value in zip(owners, texts)], np.uint64)
            encoded, pieces, done = [], np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
            for chunk in _chunks(texts):
                found = [segments(part) for _, part in chunk]
                numbers, counts = np.array([number for number, _ in chunk]), np.array([len(f) for f in found])
                place = spread(done[numbers] + 1, counts).astype(np.uint64)
                draws = mixed(np.repeat(keys[numbers], counts) + place * _STEP)
                ids, sizes = sampled.encode([segment for f in found for segment in f], draws)
                encoded.append(ids)
                np.add.at(pieces, np.repeat(numbers, counts), sizes)
                done[numbers] += counts
            ends = np.append(0, np.cumsum(pieces)).astype(np.int32)
            column = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *encoded])))
            kept = [n for n in batch.schema.names if n != to]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), column], [*kept, to])

    rest = df.drop(to)
    return rest.mapInArrow(encode, T.StructType([*rest.schema, T.StructField(to, T.ArrayType(T.IntegerType()))]))


def decode_documents(df: DataFrame, model_path: str, ids: str = "piece_ids", to: str = "decoded") -> DataFrame:
    """``df`` with the text of its piece ids in column ``to``.  Null and empty
    arrays decode to an empty text; other columns and repeated rows stay."""
    spark = df.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(PieceModel(model_path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in in_parts(batches):
            texts = [text for start in range(0, batch.num_rows, 100) for text in model.decode_all(batch.column(ids).slice(start, 100))]
            kept = [n for n in batch.schema.names if n != to]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in kept), pa.array(texts, pa.string())], [*kept, to]
            )

    rest = df.drop(to)
    return rest.mapInArrow(decode, T.StructType([*rest.schema, T.StructField(to, T.StringType())]))


def document_piece_samples(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """One sampled encoding of every document, decoded again to prove that no
    character was lost.  The model defaults to ``piece_bpe_32k.model`` in the
    folder that TOKENIZER_DIR names."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    decoded = decode_documents(encode_documents(documents, model_path), model_path)
    return decoded.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_pieces"),
        "piece_ids",
        (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("lossless"),
    )
