"""What was known at the time: as-of joins on two time axes.

A version counts for a fact if it is valid by the fact's event time *and* had
arrived when the fact did.  Sorting by one of the times does not settle the
other, and comparing each fact with all versions that may have arrived late
grows with the square of the input.

Instead, the versions of a key are numbered by event time.  Those valid by a
fact's time are then the first n, and any first n numbers are made up of a few
blocks whose sizes are different powers of two: the first 13 are a block of 8,
one of 4 and one of 1.  In each block, the latest version that had arrived is a
running maximum in order of arrival.  So a fact is looked up in at most log2(n)
blocks, and each version stands in as many.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.asof import HOUR_MS, asof_join
from rivulet.operators.scan import Running, range_chunk, running_aggregates
from rivulet.session import scratch_path


def _micros(arrival: str) -> Column:
    return F.round(F.col(arrival) * 1000).cast("long")


def known_asof_join(
    facts: DataFrame, versions: DataFrame, *, key: str, fact_id: str, fact_time: str, fact_arrival: str,
    version_time: str, version_arrival: str, version_order: str, payload: Sequence[str],
) -> DataFrame:
    """(fact_id, *payload) of each fact that has a version: the one with the
    latest event time, then the greatest order, among those valid by the fact's
    time that had arrived by the fact's arrival.

    Times are epoch milliseconds; arrivals may have fractions, down to
    microseconds.  Rows with a null key or time never match.
    """
    f = facts.select(F.col(key).alias("key"), F.col(fact_id).alias("fact_id"), F.col(fact_time).alias("at"), _micros(fact_arrival).alias("time"))
    f = f.where("key IS NOT NULL AND at IS NOT NULL AND time IS NOT NULL")
    v = versions.select(
        F.col(key).alias("key"), F.col(version_time).alias("since"), F.col(version_order).alias("nr"),
        _micros(version_arrival).alias("time"), F.struct(*payload).alias("payload"),
    ).where("key IS NOT NULL AND since IS NOT NULL AND time IS NOT NULL")
    numbered = running_aggregates(
        v, keys=["key"], order=["since", "nr"], chunk=range_chunk("since", HOUR_MS), aggs=[Running("number", "count", F.lit(1))]
    )
    path = scratch_path(versions.sparkSession, "numbered-versions")  # used three times
    numbered.write.parquet(path)
    numbered = versions.sparkSession.read.schema(numbered.schema).parquet(path)
    most = numbered.agg(F.max("number")).first()[0] or 1
    sizes = f"sequence(0, {most.bit_length() - 1})"  # as powers of two

    valid = asof_join(
        f, numbered, key="key", fact_time="at", version_time="since", version_order="number", payload=["number"]
    ).withColumnRenamed("number", "n")
    asked = valid.select(
        "key", "fact_id", "time", F.lit(1).alias("side"), "n", F.explode(F.expr(f"filter({sizes}, s -> shiftright(n, s) % 2 = 1)")).alias("size")
    ).withColumn("block", F.expr("shiftright(n, size) - 1")).drop("n")
    # blocks with odd numbers are never asked for: two of them make a larger one
    held = numbered.select(
        "key", "time", F.lit(0).alias("side"), "number", F.explode(F.expr(f"filter({sizes}, s -> shiftright(number - 1, s) % 2 = 0)")).alias("size")
    ).withColumn("block", F.expr("shiftright(number - 1, size)"))
    arrived = running_aggregates(
        held.unionByName(asked, allowMissingColumns=True), keys=["key", "size", "block"], order=["time", "side"],
        chunk=range_chunk("time", HOUR_MS * 1000), aggs=[Running("latest", "max", F.col("number"))],
    )
    latest = arrived.where("side = 1").groupBy("key", "fact_id").agg(F.max("latest").alias("number"))
    return latest.join(numbered, ["key", "number"]).select("fact_id", "payload.*")
