"""Writing to database tables over JDBC.

* ``append``: batched inserts from every task (``batchsize`` rows per round
  trip).
* ``insert_batch``: for ``foreachBatch``; rows carry their micro-batch id, and
  a replayed batch first deletes its earlier rows, so a replay never adds
  rows twice.
* ``upsert_batch``: for ``foreachBatch``; the last change per key is written
  in parallel to a staging table, then one ``MERGE`` applies updates, inserts
  and deletes.  Writing absolute values (not increments) makes a replayed
  batch leave the table unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

DEFAULT_BATCH_SIZE = 2000


def append(df: DataFrame, url: str, table: str, *, batch_size: int = DEFAULT_BATCH_SIZE,
           properties: dict[str, str] | None = None) -> None:
    w = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.save()


def _execute(spark: SparkSession, url: str, statement: str, properties: dict[str, str] | None = None) -> None:
    """Run one statement on the database (a single call from the driver;
    no rows travel with it)."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        try:
            stmt.execute(statement)
        finally:
            stmt.close()
    finally:
        conn.close()


def _q(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def insert_batch(df: DataFrame, batch_id: int, url: str, table: str, *, batch_column: str = "batch_id",
                 batch_size: int = 5000, properties: dict[str, str] | None = None) -> None:
    """Idempotent insert of one micro-batch (``df`` holds the batch's rows)."""
    from pyspark.sql import functions as F

    _execute(df.sparkSession, url, f"DELETE FROM {table} WHERE {_q(batch_column)} = {int(batch_id)}", properties)
    append(df.withColumn(batch_column, F.lit(int(batch_id)).cast("long")), url, table, batch_size=batch_size,
           properties=properties)


def merge_statement(table: str, staging: str, keys: Sequence[str], columns: Sequence[str],
                    deleted_column: str | None = None) -> str:
    """Standard SQL ``MERGE`` of ``staging`` into ``table`` on ``keys``."""
    on = " AND ".join(f"t.{_q(k)} = s.{_q(k)}" for k in keys)
    values = [c for c in columns if c not in keys]
    update = ", ".join(f"{_q(c)} = s.{_q(c)}" for c in values)
    insert_cols = ", ".join(_q(c) for c in columns)
    insert_vals = ", ".join(f"s.{_q(c)}" for c in columns)
    parts = [f"MERGE INTO {table} t USING {staging} s ON ({on})"]
    if deleted_column:
        parts.append(f"WHEN MATCHED AND s.{_q(deleted_column)} = 1 THEN DELETE")
        parts.append(f"WHEN MATCHED THEN UPDATE SET {update}")
        parts.append(f"WHEN NOT MATCHED AND s.{_q(deleted_column)} = 0 THEN INSERT ({insert_cols}) VALUES ({insert_vals})")
    else:
        parts.append(f"WHEN MATCHED THEN UPDATE SET {update}")
        parts.append(f"WHEN NOT MATCHED THEN INSERT ({insert_cols}) VALUES ({insert_vals})")
    return " ".join(parts)


def upsert_batch(df: DataFrame, url: str, table: str, *, keys: Sequence[str], staging: str,
                 deleted_column: str | None = None, properties: dict[str, str] | None = None) -> None:
    """Apply one micro-batch of keyed changes (one row per key, absolute
    values; ``deleted_column`` = 1 marks a removed key)."""
    columns = [c for c in df.columns if c != deleted_column]
    w = (df.write.format("jdbc").mode("overwrite").option("truncate", "true")
         .option("url", url).option("dbtable", staging))
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.save()
    _execute(df.sparkSession, url, merge_statement(table, staging, keys, columns, deleted_column), properties)
