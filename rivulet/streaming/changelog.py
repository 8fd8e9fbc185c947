"""Publishing a ranking as a changelog, once per micro-batch.

A top-N over an updating aggregate changes as counts move; Spark does not
propagate retractions, so each micro-batch recomputes the top-N from the
aggregate's complete result (a distributed top-k, never a collect) and
publishes the difference with the previous batch's top-N: deletes for rows
that left, adds for rows that entered.  Snapshots and messages are written
per batch id, so a replayed batch publishes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.changelog import lowest_users
from rivulet.sinks.files import latest_batch, write_batch_once
from rivulet.streaming.runner import run_available, stream_folder


def lowest_n_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Delete messages for rows that left, add messages for rows that
    entered (rows compared whole: rank, user, count)."""
    cols = current.columns
    gone = previous.select(*cols).exceptAll(current.select(*cols)).withColumn("is_add", F.lit(False))
    new = current.select(*cols).exceptAll(previous.select(*cols)).withColumn("is_add", F.lit(True))
    return gone.unionByName(new)


def run_lowest_visits_changelog(spark: SparkSession, visits_dir: str, out: str, n: int = 2,
                                max_files_per_trigger: int | None = None) -> None:
    """Count urls per user continuously; after each micro-batch publish the
    add/delete messages of the ``n`` least active users to ``out/changes``
    and the new top-``n`` to ``out/top``."""
    schema = spark.read.parquet(visits_dir).schema
    visits = stream_folder(spark, visits_dir, schema, max_files_per_trigger)
    counts = visits.groupBy("user").agg(F.count("url").alias("cnt"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        current = lowest_users(batch, n).select(F.col("rank").cast("int").alias("rank"), "user", "cnt").cache()
        try:
            previous = latest_batch(spark, f"{out}/top", batch_id, current.schema)
            changes = lowest_n_changes(previous, current).withColumn("batch_id", F.lit(batch_id).cast("long"))
            write_batch_once(changes, f"{out}/changes", batch_id)
            write_batch_once(current, f"{out}/top", batch_id)
        finally:
            current.unpersist()

    run_available(counts, checkpoint=f"{out}/_checkpoint", output_mode="complete", foreach_batch=publish)


def fold_changes(changes: DataFrame) -> DataFrame:
    """The rows left after applying all messages in batch order."""
    ordered = changes.withColumn("sign", F.when(F.col("is_add"), 1).otherwise(-1))
    net = ordered.groupBy("rank", "user", "cnt").agg(F.sum("sign").alias("net"))
    return net.where(F.col("net") > 0).select("rank", "user", "cnt")
