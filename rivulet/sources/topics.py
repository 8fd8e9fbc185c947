"""Reading topics with Spark's Kafka source.

Rows arrive in the broker layout (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``); the decoders in
``rivulet.functions.records`` turn ``value`` into typed columns.  The same
decoders run on Parquet exports of a topic in that layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

START_EARLIEST = "earliest"
START_LATEST = "latest"


def read_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str, *, start: str = START_EARLIEST,
                      extra_options: dict[str, str] | None = None) -> DataFrame:
    """A topic as a stream, replaying from the earliest retained record or
    reading only new ones.  When the query restarts from a checkpoint, the
    checkpointed offsets take precedence over ``start``.  The query fails if the
    topic no longer has records that it should read."""
    if start not in (START_EARLIEST, START_LATEST):
        raise ValueError("start must be 'earliest' or 'latest'")
    r = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
         .option("subscribe", topic).option("startingOffsets", start))
    for k, v in (extra_options or {}).items():
        r = r.option(k, v)
    return r.load()


def read_topic_batch(spark: SparkSession, bootstrap_servers: str, topic: str,
                     extra_options: dict[str, str] | None = None) -> DataFrame:
    """Everything currently retained in a topic, as a batch."""
    r = (spark.read.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
         .option("subscribe", topic).option("startingOffsets", "earliest").option("endingOffsets", "latest"))
    for k, v in (extra_options or {}).items():
        r = r.option(k, v)
    return r.load()
