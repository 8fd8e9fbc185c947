"""User code on Spark's vectorized Python paths.

Built-in column functions are preferred everywhere in this package; these
wrappers are for code that cannot be expressed with them.  All of them move
data in Arrow batches: a pandas function sees thousands of rows per call,
never one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf, udtf
from pyspark.sql.types import StructType

from rivulet.session import ship_package


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType | str) -> DataFrame:
    """One output row per input row (or a filtered subset), computed by a
    pandas function over Arrow batches (``mapInPandas``)."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema)


def scalar(fn: Callable[[pd.Series], pd.Series], return_type: str):
    """A vectorized scalar function usable in ``select`` and, once
    registered with ``spark.udf.register``, in SQL."""
    return pandas_udf(fn, return_type)


@udtf(returnType="pos: int, word: string")
class SplitWords:
    """Table function for SQL callers: one row per word of a line, with its
    1-based position (same word rule as ``rivulet.functions.text``)."""

    def eval(self, line: str | None, lower: bool = False):
        import re

        if line is None:
            return
        text = line.lower() if lower else line
        for i, w in enumerate(t for t in re.split(r"[^A-Za-z0-9_]+", text) if t):
            yield i + 1, w


def register_sql_functions(spark: SparkSession) -> None:
    """Register the table functions so SQL can call them with ``LATERAL``."""
    ship_package(spark)
    spark.udtf.register("split_words", SplitWords)


def lateral_lookup(spark: SparkSession, facts: DataFrame, dimension: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The dimension's rows for each fact's key as a correlated ``LATERAL``
    subquery; Catalyst decorrelates it into an equi-join."""
    f_view = f"lateral_facts_{abs(id(facts))}"
    d_view = f"lateral_dim_{abs(id(dimension))}"
    facts.createOrReplaceTempView(f_view)
    dimension.createOrReplaceTempView(d_view)
    cols = ", ".join(f"d.`{c}`" for c in columns)
    return spark.sql(
        f"SELECT f.*, l.* FROM {f_view} f, LATERAL (SELECT {cols} FROM {d_view} d WHERE d.`{key}` = f.`{key}`) l"
    )
