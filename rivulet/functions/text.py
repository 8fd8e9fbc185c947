"""Tokenizing text lines into words.

A word is a maximal run of ASCII letters, ASCII digits and underscore; every
other character (accented, Cyrillic or Chinese letters included) separates
words, as Java's ``\\W`` does.  Lower-casing, when asked for, happens before
splitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NON_WORD = "[^A-Za-z0-9_]+"


def words(line: Column, lower: bool = False) -> Column:
    """Array of the non-empty words of ``line`` (null for a null line)."""
    text = F.lower(line) if lower else line
    return F.filter(F.split(text, NON_WORD), lambda w: w != F.lit(""))


def explode_words(df: DataFrame, line: str, keep: list[str], lower: bool = False) -> DataFrame:
    """One row per word occurrence: ``keep`` columns, ``pos`` (1-based
    position among the line's words) and ``word``.  Null lines give none."""
    return df.select(*keep, F.posexplode(words(F.col(line), lower)).alias("pos", "word")).withColumn(
        "pos", (F.col("pos") + 1).cast("int")
    )
