"""The shop's jobs.  Each public job is ``job(spark, tables_dir) -> DataFrame``
over the Parquet tables in ``tables_dir``."""
