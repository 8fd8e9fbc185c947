"""Quality rules on repetition, within a document and across a host.

Lines that many documents of one host share (menus, notices, licence lines)
say nothing about a document.  They are found by hash, counted once for each
distinct text, and taken out; a document that loses most of its words that way
is rejected.  Everything here is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 3
LEAST_WORDS = 50


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once for each row, however often
    the body refers to it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, SPACES), lambda word: word != "")


def _covered(repeats: Column) -> Column:
    """Words covered by windows that start at these ascending positions."""
    steps = F.transform(
        repeats, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(repeats, i + 1) - at, F.lit(WINDOW)))
    )
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window found twice or more."""

    def repeats(hashes: Column) -> Column:
        """Ascending starts of the windows whose hash occurs again."""
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        starts = bind(
            placed,
            lambda all_: F.transform(
                all_,
                lambda one, i: F.when(
                    (F.get(all_, i - 1)["h"] == one["h"]) | (F.get(all_, i + 1)["h"] == one["h"]), one["at"]
                ),
            ),
        )
        return F.sort_array(F.filter(starts, lambda at: at.isNotNull()))

    def count(hashes: Column) -> Column:
        unique = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(unique, 0).otherwise(bind(repeats(hashes), _covered))

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))),
    )
    return F.when(F.size(words) > WINDOW, bind(windows, count)).otherwise(0)


def text_measures(text: Column) -> Column:
    """A struct of counts for a whole text: ``n_words``, ``word_chars`` (code
    points in words), ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines
    with a word that equal an earlier line) and ``n_repeat_words``."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bind(
        words_of(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
        ),
    )


def line_hashes(text: Column) -> Column:
    """A hash for each line, blind to case, digits and the width of spaces;
    null for blank lines."""
    return F.transform(
        F.split(text, "\n"),
        lambda line: F.when(
            line.rlike(r"[^\x20\x09-\x0D]"), F.xxhash64(F.trim(F.regexp_replace(F.lower(line), r"[\s\d]+", " ")))
        ),
    )


def frequent_lines(df: DataFrame, text: str, host: str, least: int) -> DataFrame:
    """(of, lines) for each distinct text with frequent lines: the struct of
    its host and hash, and the hashes of these lines.  Frequent are lines that
    ``least`` distinct texts of a host have, however large the host is."""
    texts = df.select(F.col(host).alias("host"), F.xxhash64(text).alias("hash"), F.col(text).alias("text"))
    lines = texts.select("host", "hash", F.explode(F.array_distinct(line_hashes(F.col("text")))).alias("line"))
    lines = lines.where("line is not null").distinct()
    frequent = lines.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    # Joins on structs deal both sides out anew, so that the rows of a very
    # common line or text can be split between tasks.
    frequent = frequent.select(F.struct("host", "line").alias("key"))
    found = lines.withColumn("key", F.struct("host", "line")).join(frequent, "key", "left_semi")
    by_text = found.groupBy("host", "hash").agg(F.collect_set("line").alias("lines"))
    return by_text.select(F.struct("host", "hash").alias("of"), "lines")


def apply_rules(
    df: DataFrame,
    text: str = "text",
    host: str = "source",
    least: int = 20,
    most_lost: float = 0.5,
) -> DataFrame:
    """``df`` with ``measures`` (see ``text_measures``), ``base_failed``,
    ``cleaned`` and ``kept``.

    ``cleaned`` is the text without its host's frequent lines (see
    ``frequent_lines``); blank lines stay.  The base rules fail a text of fewer
    than 50 words and one with more than half of its words in repeated
    three-word windows.  A text that passes them is kept unless ``cleaned``
    lacks more than ``most_lost`` of its words.  Null texts count as empty, and
    rows without a host form one host.  Other columns and repeated rows stay;
    columns with the four names are replaced.
    """
    added = ["measures", "base_failed", "cleaned", "kept"]
    whole, of = F.coalesce(F.col(text), F.lit("")), F.coalesce(F.col(host).cast("string"), F.lit(""))
    source = df.select(of.alias("host"), whole.alias("text"))
    frequent = frequent_lines(source, "text", "host", least).select(
        F.col("of").alias("_of"), F.col("lines").alias("_frequent_lines")
    )
    rest = df.drop(*added)
    lines = F.filter(
        F.arrays_zip(F.split(whole, "\n").alias("line"), line_hashes(whole).alias("hash")),
        lambda x: x["hash"].isNull() | ~F.array_contains(F.col("_frequent_lines"), x["hash"]),
    )
    cleaned = F.when(F.col("_frequent_lines").isNull(), whole).otherwise(F.array_join(lines["line"], "\n"))
    measures = F.col("measures")
    failed = (measures["n_words"] < LEAST_WORDS) | (100 * measures["n_repeat_words"] > 50 * measures["n_words"])
    lost = F.when(F.col("_frequent_lines").isNull(), 0).otherwise(measures["n_words"] - F.size(words_of(F.col("cleaned"))))
    depleted = lost > most_lost * measures["n_words"]
    return (
        rest.withColumn("measures", text_measures(whole))
        .join(frequent, F.struct(of.alias("host"), F.xxhash64(whole).alias("hash")) == F.col("_of"), "left")
        .withColumn("cleaned", cleaned)
        .select(*rest.columns, "measures", failed.alias("base_failed"), "cleaned", (~failed & ~depleted).alias("kept"))
    )


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition measures of every document, whether it is kept, and a digest
    of its text without frequent lines; its source is the host."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source")
    ruled = apply_rules(documents)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    cleaned = F.sha2(F.col("cleaned").cast("binary"), 256)
    return ruled.select("doc_id", *(F.col("measures")[n].alias(n) for n in names), "base_failed", "kept", cleaned.alias("cleaned_sha256"))
