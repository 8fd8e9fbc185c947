"""Streaming temporal join: facts meet the dimension version valid at their
event time, released once the watermark passes them.

The watermark is the lower of both inputs': a fact is final only when no version
at or before its time can still arrive.  Until then it waits in files, along with
the newest version of each key behind the watermark and all later versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.asof import asof_join
from rivulet.streaming.waiting import WaitingStream, due


class StreamingAsofJoin(WaitingStream):
    """Inner as-of join of two streams.

    ``fact_time`` and ``version_time`` are epoch milliseconds; at equal times the
    greatest ``version_order`` wins.  ``delay_ms`` is the largest disorder that is
    waited for.  ``out/data`` gets ``fact_columns`` and ``payload`` of each match
    once; a later version never revises it.  Records without a key or time are
    rejected.  Redelivered copies must equal the first record in all columns.
    """

    def __init__(
        self, out: str, delay_ms: int, *, key: str, fact_time: str, fact_columns: Sequence[str],
        version_time: str, version_order: str, payload: Sequence[str],
    ):
        super().__init__(out, delay_ms, ["fact", "version"], ["fact"], self._joined, self._needed)
        self.key, self.order, self.payload = key, version_order, list(payload)
        self.sides = {"fact": (fact_time, list(fact_columns)), "version": (version_time, list(dict.fromkeys([version_order, *payload])))}

    def join(self, facts: DataFrame, versions: DataFrame) -> None:
        """Reads all that is available of both streams (see ``run``)."""
        sides = []
        for (name, (time, columns)), df in zip(self.sides.items(), (facts, versions)):
            unusable = F.col(self.key).isNull() | F.col(time).isNull()
            sides.append(
                df.select(
                    F.lit(name).alias("input"), F.col(time).alias("ms"), F.col(self.key).alias("key"),
                    F.struct(*columns).alias(name), F.when(unusable, F.to_json(F.struct("*"))).alias("record"),
                )
            )
        self.run(sides[0].unionByName(sides[1], allowMissingColumns=True))

    def _needed(self, rows: DataFrame, watermark: int | None) -> DataFrame:
        ahead = due(F.col("ms"), watermark, None)
        latest = F.max_by(F.struct(*rows.columns), F.struct("ms", f"version.{self.order}")).alias("row")
        newest = rows.where(~ahead & (F.col("input") == "version")).groupBy("key").agg(latest)
        return rows.where(ahead).unionByName(newest.select("row.*"))

    def _joined(self, rows: DataFrame, after: int | None, upto: int | None) -> DataFrame:
        facts = rows.where((F.col("input") == "fact") & due(F.col("ms"), after, upto)).select("fact.*")
        named = {f"version_{i}": c for i, c in enumerate(self.payload)}
        versions = rows.where(F.col("input") == "version").select(
            F.col("key").alias(self.key), F.col("ms").alias("version_at"), F.col(f"version.{self.order}").alias("version_rank"),
            *[F.col(f"version.{c}").alias(name) for name, c in named.items()],
        )
        joined = asof_join(
            facts, versions, key=self.key, fact_time=self.sides["fact"][0], version_time="version_at", version_order="version_rank",
            payload=list(named),
        )
        return joined.withColumnsRenamed(named)
