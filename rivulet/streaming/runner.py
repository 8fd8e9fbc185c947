"""Running a streaming query to completion and reading its sink back.

A topic export in Parquet is replayed as a bounded stream with the
``availableNow`` trigger: every file present at start is consumed in one or
more micro-batches, the sink commits with each checkpoint, and the query
stops by itself.  A restart with the same checkpoint resumes where the last
committed batch ended, so nothing is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rivulet.session import prepare_streaming


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` (a file or a folder of files) as a
    stream.  The schema comes from the files, never inferred per batch."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # a glob, so that a single-file table is accepted by the file source
    return reader.parquet(path[:-1] + "[t]")


def table_glob(tables_dir: str, name: str) -> str:
    """A path pattern for ``<tables_dir>/<name>.parquet`` that the file
    stream source accepts whether the table is one file or a folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def stream_folder(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_available(
    df: DataFrame,
    *,
    checkpoint: str,
    sink_format: str | None = None,
    path: str | None = None,
    output_mode: str = "append",
    partition_by: Sequence[str] | None = None,
    options: dict[str, str] | None = None,
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Start ``df`` with the ``availableNow`` trigger and wait for it to end.

    Either ``sink_format`` + ``path`` (a file sink, committed per batch) or
    ``foreach_batch`` (an idempotent writer keyed by batch id) is required.
    However long the input takes, all of it is read.  Raises if the query fails.
    """
    prepare_streaming(df.sparkSession)
    w = df.writeStream.trigger(availableNow=True).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if foreach_batch is not None:
        w = w.foreachBatch(foreach_batch)
    else:
        w = w.format(sink_format).option("path", path)
        if partition_by:
            w = w.partitionBy(*partition_by)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    q = w.start()
    try:
        q.awaitTermination()
    finally:
        if q.isActive:
            q.stop()
    exc = q.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")
    return q
