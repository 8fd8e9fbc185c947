"""Publishing rows to a topic.

Rows are shaped into the layout that Spark's Kafka sink expects: ``value`` (and
optionally ``key`` and ``headers``).  The sink takes no record timestamp, so an
event time travels as a header.  Without a broker the same messages can go to a
folder in any file format, as a log that other jobs read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.sinks.files import write_batch_once

TIME_HEADER = "event_time_ms"


def topic_rows(value: Column, key: Column | None = None, event_time: Column | None = None) -> list[Column]:
    cols = [value.cast("string").alias("value")]
    if key is not None:
        cols.append(key.cast("string").alias("key"))
    if event_time is not None:
        ms = F.unix_millis(event_time).cast("string").cast("binary")
        cols.append(F.array(F.struct(F.lit(TIME_HEADER).alias("key"), ms.alias("value"))).alias("headers"))
    return cols


def event_time_header() -> Column:
    """The event time that ``topic_rows`` put into a message's headers."""
    ms = F.filter("headers", lambda h: h["key"] == TIME_HEADER)[0]["value"]
    return F.timestamp_millis(ms.cast("string").cast("long"))


class Topic:
    """A topic to write to: on a broker (``kafka``, with the sink's options), or
    a folder of ``location`` in a file format."""

    def __init__(self, name: str, fmt: str = "kafka", location: str | None = None, **options: str):
        self.name, self.fmt, self.location, self.options = name, fmt, location, options

    def write(self, messages: DataFrame, batch_id: int = 0) -> None:
        """Publishes the messages of a batch job, or of a stream's micro-batch.

        In a folder a repeated batch leaves its messages once.  A broker gets
        them again if a batch is cut off and repeated, so give messages a key
        by which their readers can tell copies."""
        if self.location is None:
            messages.write.format(self.fmt).options(topic=self.name, **self.options).save()
        else:
            write_batch_once(messages.withColumn("topic", F.lit(self.name)), f"{self.location}/{self.name}", batch_id, self.fmt, options=self.options)

    def read(self, spark, schema: str = "value string, key string") -> DataFrame:
        """What was published to a folder."""
        return spark.read.schema(schema).format(self.fmt).options(**self.options).load(f"{self.location}/{self.name}/*")
