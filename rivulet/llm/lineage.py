"""Intermediate results that outlive the executors that made them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rivulet.session import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """``df``, computed now and kept in the session's shared checkpoint folder.
    Later steps read it from there, also after executors are lost."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(f"{checkpoint_root(df.sparkSession)}/rdd")
    return df.checkpoint()
