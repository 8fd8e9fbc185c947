"""Streams whose results must wait for the watermark, with the waiting rows in
files.

Some results are only known once no earlier event can arrive any more: which
version was valid, or that nothing followed.  Here every micro-batch adds its
rows to those that still matter, takes the results whose time has come, and
writes the rest to Parquet for the next batch.  The work of a batch is an
ordinary batch job, so it spreads hot keys and spills like one, and a repeated
batch writes nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sinks.files import batch_ids, latest_batch, remove_batch, write_batch_once
from rivulet.streaming.runner import run_available

#: Names the batch that holds what still waited when the input ended.
AFTER_END = -1
_PROGRESS = "latest map<string, long>, watermark long"

#: From all rows that matter, the results that fall due after one watermark (null:
#: from the start) and up to another (null: all of them), both in milliseconds.
Release = Callable[[DataFrame, int | None, int | None], DataFrame]


def due(ms: Column, after: int | None, upto: int | None) -> Column:
    """Whether a time lies after one watermark and not after another."""
    return (F.lit(after is None) | (ms > F.lit(after))) & (F.lit(upto is None) | (ms <= F.lit(upto)))


class WaitingStream:
    """A stream with its progress, waiting rows and results in ``out``.

    Its rows need ``input`` (the name of the topic or table they come from),
    ``ms`` (event time in milliseconds) and ``record`` (null, or the text of a
    record that cannot be used).  The watermark is the lowest of the inputs'
    latest times, less ``delay_ms``.

    ``release`` gives the results due, ``keep(rows, watermark)`` what later
    batches still need.  Results go to ``out/data``, each once; ``publish``, if
    given, gets them as well, again if a batch is repeated.  Unusable records go
    to ``out/rejected``, and so do rows of the inputs in ``in_time`` that arrive
    behind the watermark: late ones, and copies of rows that are already done.
    """

    def __init__(
        self, out: str, delay_ms: int, inputs: Sequence[str], in_time: Sequence[str], release: Release,
        keep: Callable[[DataFrame, int | None], DataFrame], publish: Callable[[DataFrame, int], None] | None = None,
    ):
        self.out, self.delay_ms, self.inputs, self.in_time = out, delay_ms, list(inputs), list(in_time)
        self.release, self.keep, self.publish = release, keep, publish

    def run(self, rows: DataFrame) -> None:
        """Reads all that is available.  Another run with the same ``out``
        continues where this one ended, also if it was cut off."""
        made: list[int] = []  # batches whose waiting rows this run wrote

        def step(batch: DataFrame, batch_id: int) -> None:
            if self._step(batch, batch_id):
                made.append(batch_id)
            if len(made) > 2:
                remove_batch(batch.sparkSession, f"{self.out}/waiting", made.pop(0))

        run_available(rows, checkpoint=f"{self.out}/_checkpoint", foreach_batch=step)

    def _step(self, batch: DataFrame, batch_id: int) -> bool:
        spark = batch.sparkSession
        if AFTER_END in batch_ids(spark, f"{self.out}/data"):
            raise RuntimeError(f"more input after the end of the input was declared: {self.out}")
        progress = latest_batch(spark, f"{self.out}/progress", batch_id, _PROGRESS).first()
        before = progress.watermark if progress else None
        latest = dict(progress.latest) if progress else {}
        for name, ms in batch.groupBy("input").agg(F.max("ms")).collect():
            latest[name] = max((t for t in (ms, latest.get(name)) if t is not None), default=None)
        times = [latest.get(name) for name in self.inputs]
        watermark = None if None in times else min(times) - self.delay_ms

        late = F.col("input").isin(self.in_time) & F.coalesce(F.col("ms") <= F.lit(before), F.lit(False))
        reason = F.when(F.col("record").isNull(), "late").otherwise("unusable").alias("reason")
        rejected = batch.where(F.col("record").isNotNull() | late)
        whole = F.coalesce("record", F.to_json(F.struct(*[c for c in batch.columns if c != "record"]))).alias("record")
        write_batch_once(rejected.select("input", reason, whole), f"{self.out}/rejected", batch_id)

        fresh = batch.where(F.col("record").isNull() & ~late).drop("record")
        rows = latest_batch(spark, f"{self.out}/waiting", batch_id, fresh.schema).unionByName(fresh).distinct().persist()
        try:
            written = write_batch_once(self.keep(rows, watermark), f"{self.out}/waiting", batch_id)
            results = self.release(rows, before, watermark) if watermark is not None else self.release(rows, None, None).limit(0)
            self._write(results, batch_id)
        finally:
            rows.unpersist()
        write_batch_once(spark.createDataFrame([(latest, watermark)], _PROGRESS), f"{self.out}/progress", batch_id)
        return written

    def _write(self, results: DataFrame, batch_id: int) -> None:
        write_batch_once(results, f"{self.out}/data", batch_id)
        if self.publish:
            self.publish(results.sparkSession.read.schema(results.schema).parquet(f"{self.out}/data/batch={batch_id}"), batch_id)

    def end(self, spark: SparkSession) -> None:
        """Declares that no more input will come: releases all that still waits."""
        for last in batch_ids(spark, f"{self.out}/waiting")[-1:]:
            progress = spark.read.parquet(f"{self.out}/progress/batch={last}").first()
            rows = spark.read.parquet(f"{self.out}/waiting/batch={last}")
            self._write(self.release(rows, progress.watermark, None), AFTER_END)
