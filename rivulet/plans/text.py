"""Word counts over text lines, batch and running, and text-length
histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import explode_words, words
from rivulet.operators.scan import Running, range_chunk, running_aggregates
from rivulet.session import scratch_path
from rivulet.sources.tables import read_table

LINE_CHUNK = 1 << 14


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def word_totals(lines: DataFrame, line: str = "value", lower: bool = True) -> DataFrame:
    """(word, count) over all lines: a partial-aggregated count, so frequent
    words are combined map-side."""
    return (
        lines.select(F.explode(words(F.col(line), lower)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def word_count_text_files(spark: SparkSession, lines_path: str, out: str) -> DataFrame:
    """Read line files, count lower-cased words, write the totals as CSV
    under ``out``; returns the CSV read back."""
    totals = word_totals(spark.read.text(lines_path), "value", lower=True)
    totals.write.mode("overwrite").csv(out)
    return spark.read.schema("word STRING, count BIGINT").csv(out)


WORD_COUNT_BATCH_SQL = """
SELECT word, count(*) AS count FROM (
  SELECT unnest(regexp_split_to_array(lower(line), '[^A-Za-z0-9_]+')) AS word FROM text_lines)
WHERE word <> '' GROUP BY word
"""


def running_word_counts(lines: DataFrame, lower: bool, chunk: int = LINE_CHUNK) -> DataFrame:
    """One row per word occurrence with the word's running count, ordering
    occurrences by (line_id, pos).  Chunked by line_id ranges, so a frequent
    word is counted by many tasks."""
    occ = explode_words(lines, "line", ["line_id", "written_at"], lower=lower)
    return running_aggregates(
        occ, keys=["word"], order=["line_id", "pos"], chunk=range_chunk("line_id", chunk),
        aggs=[Running("count", "count", F.lit(1))],
    ).withColumn("count", F.col("count").cast("long"))


def word_count_stream_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of each case-sensitive word, per occurrence."""
    return running_word_counts(_lines(spark, tables_dir), lower=False).select("line_id", "pos", "word", "count")


WORD_COUNT_STREAM_PARQUET_SQL = """
WITH o AS (SELECT line_id, unnest(generate_series(1, len(ws))) AS pos, unnest(ws) AS word
           FROM (SELECT line_id, list_filter(regexp_split_to_array(line, '[^A-Za-z0-9_]+'), lambda x: x <> '') AS ws
                 FROM text_lines WHERE line IS NOT NULL))
SELECT line_id, CAST(pos AS INTEGER) AS pos, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM o
"""


def word_count_stream_text_rolling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of each lower-cased word as ``(word,count)`` lines."""
    r = running_word_counts(_lines(spark, tables_dir), lower=True)
    return r.select("line_id", "pos", F.format_string("(%s,%d)", F.col("word"), F.col("count")).alias("line"))


WORD_COUNT_STREAM_TEXT_ROLLING_SQL = """
WITH o AS (SELECT line_id, unnest(generate_series(1, len(ws))) AS pos, unnest(ws) AS word
           FROM (SELECT line_id, list_filter(regexp_split_to_array(lower(line), '[^A-Za-z0-9_]+'), lambda x: x <> '') AS ws
                 FROM text_lines WHERE line IS NOT NULL))
SELECT line_id, CAST(pos AS INTEGER) AS pos,
       '(' || word || ',' || count(*) OVER (PARTITION BY word ORDER BY line_id, pos
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) || ')' AS line
FROM o
"""


def word_count_jdbc_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word table the upsert stream leaves behind: one row per
    case-sensitive word with its number of occurrences."""
    return word_totals(_lines(spark, tables_dir), "line", lower=False)


WORD_COUNT_JDBC_UPSERT_SQL = """
SELECT word, count(*) AS count FROM (
  SELECT unnest(regexp_split_to_array(line, '[^A-Za-z0-9_]+')) AS word FROM text_lines)
WHERE word <> '' GROUP BY word
"""


def word_running_totals_jdbc_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows the insert stream leaves behind: (word, 1) ... (word, n) for
    each lower-cased word with n occurrences."""
    return running_word_counts(_lines(spark, tables_dir), lower=True).select("word", "count")


WORD_RUNNING_TOTALS_JDBC_INSERT_SQL = """
SELECT word, row_number() OVER (PARTITION BY word) AS count FROM (
  SELECT unnest(regexp_split_to_array(lower(line), '[^A-Za-z0-9_]+')) AS word FROM text_lines)
WHERE word <> ''
"""


def length_histogram(lines: DataFrame) -> DataFrame:
    """Two-level aggregate: lines per (length, tag), then per (count, tag)
    the number of lengths with that many lines and the latest write time."""
    inner = lines.groupBy(
        F.char_length("line").alias("len"),
        F.when(F.col("line_id") > 0, F.lit(1)).otherwise(F.lit(0)).alias("tag"),
    ).agg(F.count(F.lit(1)).alias("cnt"), F.max("written_at").alias("ts"))
    return inner.groupBy("cnt", F.col("tag").alias("c_tag")).agg(
        F.count("len").alias("lencnt"), F.max("ts").alias("ts")
    ).select("cnt", "lencnt", F.col("c_tag").cast("int").alias("c_tag"), "ts")


def text_length_histogram_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table kept by the continuous two-level aggregate after all input."""
    return length_histogram(_lines(spark, tables_dir))


TEXT_LENGTH_HISTOGRAM_UPSERT_SQL = """
WITH i AS (SELECT length(line) AS len, CASE WHEN line_id > 0 THEN 1 ELSE 0 END AS tag,
                  count(*) AS cnt, max(written_at) AS ts
           FROM text_lines GROUP BY 1, 2)
SELECT cnt, count(len) AS lencnt, CAST(tag AS INTEGER) AS c_tag, max(ts) AS ts FROM i GROUP BY cnt, tag
"""


def write_compressed_lines(lines: DataFrame, path: str, codec: str = "gzip") -> None:
    """Write one text line per row (a single string column), compressed."""
    lines.write.mode("overwrite").option("compression", codec).text(path)


def compressed_text_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null lines written as gzip line files and read back."""
    out = scratch_path(spark, "lines-gzip")
    write_compressed_lines(_lines(spark, tables_dir).where(F.col("line").isNotNull()).select("line"), out)
    return spark.read.text(out).select(F.col("value").alias("line"))


COMPRESSED_TEXT_WRITE_SQL = "SELECT line FROM text_lines WHERE line IS NOT NULL"
