"""rivulet: batch and streaming shop analytics on Spark DataFrames.

The package turns raw topic records, database tables and text files into
enriched, aggregated and published tables.  Every job is a plain function from
DataFrames (or a session plus a folder of tables) to a DataFrame, so Catalyst
plans the whole thing and nothing passes through the driver.

Sub-packages:

* ``sources``   -- readers: Parquet/CSV/text/format scans, topics, JDBC, catalog.
* ``functions`` -- column expressions: local time text, JSON and text codecs,
                   tokenizing.
* ``operators`` -- relational building blocks: skew-safe running aggregates,
                   as-of and other joins, time windows, watermark audits,
                   changelogs, keyed state in batch form.
* ``streaming`` -- Structured Streaming runners and stateful processors.
* ``sinks``     -- writers: files, time buckets, topics, search-index bulk
                   payloads, JDBC append and upsert, SequenceFiles.
* ``plans``     -- the shop's jobs, each a function ``(spark, tables_dir)``.
"""

__all__ = ["session"]
