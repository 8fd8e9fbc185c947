"""Benchmark passages inside documents, by multi-pattern search over words.

The patterns are all windows of ten consecutive words of the benchmark items.
A table of word-pair shifts tells how far the search may jump without missing
a pattern; where the shift is zero, the pair selects the patterns that end in
it, and a direct comparison of the words decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.session import ship_package

WINDOW_WORDS = 10

#: ASCII bytes that are neither letters nor digits become spaces, A-Z lower case.
WORD_BYTES = bytes(
    b if b >= 128 or chr(b).isalnum() and not chr(b).isupper() else ord(chr(b).lower()) if chr(b).isalpha() else 32
    for b in range(256)
)


def overlap_words(text: str | None) -> list[bytes]:
    """Lower-case words: runs of ASCII letters, digits and all other characters
    beyond ASCII.  Null has none."""
    return text.encode().translate(WORD_BYTES).split() if text else []


class PatternSearch:
    """Patterns of one length, found in a word list by shifts over blocks."""

    def __init__(self, patterns: dict[tuple[bytes, ...], frozenset[str]], length: int):
        self.length = length
        self.block = min(2, length)
        self.longest_shift = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.ending: dict[tuple[bytes, ...], dict[tuple[bytes, ...], frozenset[str]]] = {}
        for words, items in patterns.items():
            for end in range(self.block, length + 1):
                pair = words[end - self.block : end]
                self.shift[pair] = min(self.shift.get(pair, self.longest_shift), length - end)
            self.ending.setdefault(words[-self.block :], {})[words] = items

    def find(self, words: list[bytes]) -> Iterator[tuple[int, frozenset[str]]]:
        """(start, items) of each occurrence, by start."""
        end, n, block, length = self.length, len(words), self.block, self.length
        shift, longest = self.shift.get, self.longest_shift
        while end <= n:
            pair = tuple(words[end - block : end])
            jump = shift(pair, longest)
            if jump:
                end += jump
                continue
            items = self.ending[pair].get(tuple(words[end - length : end]))
            if items:
                yield end - length, items
            end += 1


def build_searches(items: Iterable[tuple[str, str | None]]) -> list[PatternSearch]:
    """A search for each pattern length: ten words, and the whole of shorter items."""
    patterns: dict[int, dict[tuple[bytes, ...], set[str]]] = {}
    for item, text in items:
        words = overlap_words(text)
        length = min(WINDOW_WORDS, len(words))
        if length:
            for start in range(len(words) - length + 1):
                window = tuple(words[start : start + length])
                patterns.setdefault(length, {}).setdefault(window, set()).add(item)
    return [
        PatternSearch({words: frozenset(of) for words, of in found.items()}, length)
        for length, found in sorted(patterns.items())
    ]


def find_overlaps(
    df: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    characters_per_pass: int = 50_000_000,
) -> DataFrame:
    """``df`` with what it shares with the benchmark, in three more columns:
    ``overlap_words`` (number of words), ``overlap_hits`` (positions of words
    inside an occurring window, ascending) and ``overlap_items`` (ids as text,
    sorted as text).

    An item with fewer than ten words is one window; one without words, or
    with a null text or id, matches nothing.  Null texts have no words.  Other
    columns and repeated rows stay; columns with these three names are
    replaced.  The benchmark is sent to the tasks in parts of at most
    ``characters_per_pass`` characters (or one item), and each part makes its
    own pass over the documents.
    """
    ship_package(df.sparkSession)
    out = df.drop("overlap_words", "overlap_hits", "overlap_items").withColumns(
        {
            "overlap_words": F.lit(0).cast("long"),
            "overlap_hits": F.array().cast("array<int>"),
            "overlap_items": F.array().cast("array<string>"),
        }
    )
    items = benchmark.select(F.col(item_id).cast("string"), F.col(item_text)).dropna()
    part: list[tuple[str, str]] = []
    size, passes = 0, 0
    for row in items.toLocalIterator():
        if part and size + len(row[1]) > characters_per_pass:
            out = _mark(out, part, text)
            part, size, passes = [], 0, passes + 1
        part.append((row[0], row[1]))
        size += len(row[1])
    return _mark(out, part, text) if part or not passes else out


def _mark(df: DataFrame, items: list[tuple[str, str]], text: str) -> DataFrame:
    """One pass: adds the occurrences of these items to those found before."""
    shared = df.sparkSession.sparkContext.broadcast(items)
    added = ["overlap_words", "overlap_hits", "overlap_items"]

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = build_searches(shared.value)
        for batch in batches:
            counts, hits, found = [], [], []
            before = zip(batch.column("overlap_hits").to_pylist(), batch.column("overlap_items").to_pylist(), strict=True)
            for value, (old_hits, old_items) in zip(batch.column(text).to_pylist(), before, strict=True):
                words = overlap_words(value)
                covered, of = set(old_hits), set(old_items)
                for search in searches:
                    for start, matched in search.find(words):
                        covered.update(range(start, start + search.length))
                        of |= matched
                counts.append(len(words))
                hits.append(sorted(covered))
                found.append(sorted(of))
            kept = [n for n in batch.schema.names if n not in added]
            columns = [pa.array(counts, pa.int64()), pa.array(hits, pa.list_(pa.int32())), pa.array(found, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), *columns], [*kept, *added])

    rest = df.drop(*added)
    schema = T.StructType([*rest.schema, *(df.schema[n] for n in added)])
    return df.mapInArrow(mark, schema)


def document_benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which items."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_overlaps(documents, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    n_hit = F.size("overlap_hits").cast("long")
    return found.select(
        "doc_id",
        F.col("overlap_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("overlap_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap_items", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
