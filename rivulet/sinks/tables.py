"""Changing partitioned catalog tables so that a stop at any point does no harm."""

from __future__ import annotations

import uuid
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.sinks.files import move, write_batch_once


def _location(df: DataFrame, table: str, partition: str = "") -> str:
    """The folder of a table, or that of one of its partitions at present."""
    return df.sparkSession.sql(f"DESCRIBE TABLE EXTENDED {table} {partition}").where("col_name = 'Location'").first().data_type


def _partitions(spark: SparkSession, table: str) -> set[str]:
    """The names of a table's partitions, such as dt=20260305."""
    return {r.partition for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}


def _spec(name: str) -> str:
    column, value = name.split("=", 1)
    return f"PARTITION ({column} = '{value}')"


def append_batch_once(batch: DataFrame, table: str, partition: str, batch_id: int, writer: str) -> None:
    """Adds the rows of a micro-batch to ``table``, a Parquet table partitioned
    by the column ``partition``, whatever becomes of earlier attempts.

    The files are first put aside as a whole, inside the table's folder where no
    reader looks.  Then each is renamed into its partition.  An attempt that was
    cut off left the rest of its files there, and the next one only moves those;
    once all are moved, repeating the batch adds nothing.  ``writer`` names the
    stream, whose batch ids must not repeat.
    """
    spark = batch.sparkSession
    root = _location(batch, table)
    aside = f"{root}/_batches/{writer}"
    write_batch_once(batch, aside, batch_id, partition_by=[partition])
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    known = _partitions(spark, table)
    folders = {f.getPath().getName(): f.getPath() for f in fs.listStatus(path(f"{aside}/batch={batch_id}"))}
    folders = {name: folder for name, folder in folders.items() if name.startswith(f"{partition}=")}
    new = [_spec(name) for name in folders if name not in known]
    if new:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(new)}")
    for name, folder in folders.items():
        # a partition that has been replaced lies in another folder
        target = _location(batch, table, _spec(name)) if name in known else f"{root}/{name}"
        fs.mkdirs(path(target))
        for file in fs.listStatus(folder):
            move(fs, file.getPath(), path(f"{target}/{file.getPath().getName()}"))
    spark.catalog.refreshTable(table)


def replace_partitions(rows: DataFrame, table: str, partition: str) -> None:
    """Gives each partition of ``table`` that ``rows`` has rows for a new content.

    ``rows`` may be read from those partitions.  The new files are complete before
    the catalog is told, for one partition after the other, to look there; readers
    see a partition as it was or as it is to be, never something between.  The
    files used before stay where they are, for readers that still have them open,
    until the table's retention removes them.
    """
    spark = rows.sparkSession
    new = f"{_location(rows, table)}/_contents/{uuid.uuid4().hex}"
    rows.write.partitionBy(partition).parquet(new)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(new).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    known = _partitions(spark, table)
    for folder in fs.listStatus(path(new)):
        name = folder.getPath().getName()
        if name in known:
            spark.sql(f"ALTER TABLE {table} {_spec(name)} SET LOCATION '{new}/{name}'")
        elif name.startswith(f"{partition}="):
            spark.sql(f"ALTER TABLE {table} ADD {_spec(name)} LOCATION '{new}/{name}'")
    spark.catalog.refreshTable(table)


def compact_partitions(spark: SparkSession, table: str, partition: str, max_bytes: int = 128 * 1024 * 1024) -> None:
    """Gives each partition few large files in place of many small ones, and
    leaves out repeated rows.

    No file exceeds ``max_bytes``: rows are counted at their full width, before
    compression.  A run that is cut off leaves some partitions as they were, with
    the same rows, and the next run takes all of them again.  No stream may append
    to the table in the meantime.
    """
    spark.catalog.refreshTable(table)  # files that this session does not know of would be lost
    rows = spark.table(table)
    texts = [f.name for f in rows.schema if isinstance(f.dataType, T.StringType) and f.name != partition]
    width = sum((F.coalesce(F.octet_length(name), F.lit(0)) for name in texts), F.lit(8 * len(rows.columns)))
    # rows are dealt to a partition's files by hash, which leaves them slightly uneven
    files = F.ceil(F.sum(width.cast("long")) / (0.9 * max_bytes)).cast("int")
    sizes = rows.groupBy(partition).agg(files.alias("files")).collect()  # one row for each partition
    if not sizes:
        return
    ends = list(accumulate(r.files for r in sizes))
    places = spark.createDataFrame(
        [(r[0], end - r.files, r.files) for r, end in zip(sizes, ends, strict=True)],
        T.StructType([rows.schema[partition], T.StructField("_first", T.IntegerType()), T.StructField("_files", T.IntegerType())]),
    )
    file = F.col("_first") + F.pmod(F.xxhash64(*[c for c in rows.columns if c != partition]), F.col("_files")).cast("int")
    dealt = rows.distinct().join(F.broadcast(places), partition).repartitionById(ends[-1], file)
    replace_partitions(dealt.select(rows.columns), table, partition)
