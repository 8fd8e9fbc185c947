"""Removing redelivered copies.

Topic consumers see some records twice; a copy repeats the whole row under the
same identity (a message id, or topic/partition/offset).  Keeping one row per
identity is an aggregate on the identity columns: a uniform hash shuffle with
map-side combining, whatever the skew of other columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def drop_copies(df: DataFrame, identity: Sequence[str]) -> DataFrame:
    """One row per identity.  Copies are identical, so which one survives does
    not matter; on a stream, pair this with a watermark to bound state."""
    return df.dropDuplicates(list(identity))
