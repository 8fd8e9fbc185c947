"""Site-visit counts per user published as append, retract and upsert
changelogs, and a top-2 of the least active users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.changelog import lowest_users, retract_messages, upsert_messages
from rivulet.operators.scan import Running, range_chunk, running_aggregates
from rivulet.sources.tables import read_table

WATCHED_USER = "visitor_000_000001"
SEQ_CHUNK = 1 << 16


def user_visits(visits: DataFrame, user: str = WATCHED_USER) -> DataFrame:
    """The visits of one user (exact match; null never matches).  A filter
    and projection only, so on a stream it is an append-only publication."""
    return visits.where(F.col("user") == F.lit(user)).select("seq", "user", "url")


def visits_filter_append(spark: SparkSession, tables_dir: str, user: str = WATCHED_USER) -> DataFrame:
    """Publish one user's visits as an append-only stream (file sink committed
    per micro-batch) and return what was published."""
    from rivulet.session import scratch_path
    from rivulet.streaming.runner import run_available, stream_table

    out = scratch_path(spark, "visits-filter")
    run_available(user_visits(stream_table(spark, tables_dir, "page_visits"), user),
                  checkpoint=f"{out}/_checkpoint", sink_format="parquet", path=f"{out}/data", output_mode="append")
    return spark.read.parquet(f"{out}/data")


VISITS_FILTER_APPEND_SQL = "SELECT seq, \"user\", url FROM page_visits WHERE \"user\" = 'visitor_000_000001'"


def _running_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = read_table(spark, tables_dir, "page_visits").select("seq", "user", "url")
    return running_aggregates(
        v, keys=["user"], order=["seq"], chunk=range_chunk("seq", SEQ_CHUNK),
        aggs=[Running("rows", "count", F.lit(1)), Running("cnt", "count", F.col("url"))],
    )


def visits_count_retract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running url count per user as a retract changelog."""
    r = _running_counts(spark, tables_dir)
    msgs = retract_messages(
        r, first=F.col("rows") == 1, changed=F.col("url").isNotNull(), value="cnt", keep=["seq", "user"]
    )
    return msgs.select("seq", "is_add", "user", F.col("cnt").cast("long").alias("cnt"))


VISITS_COUNT_RETRACT_SQL = """
WITH r AS (SELECT seq, "user", url,
                  row_number() OVER (PARTITION BY "user" ORDER BY seq) AS rn,
                  count(url) OVER (PARTITION BY "user" ORDER BY seq) AS cnt
           FROM page_visits)
SELECT seq, true AS is_add, "user", cnt FROM r WHERE rn = 1
UNION ALL SELECT seq, false, "user", cnt - 1 FROM r WHERE rn > 1 AND url IS NOT NULL
UNION ALL SELECT seq, true, "user", cnt FROM r WHERE rn > 1 AND url IS NOT NULL
"""


def visits_count_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running url count per user as an upsert changelog keyed by user."""
    r = _running_counts(spark, tables_dir)
    return upsert_messages(r, first=F.col("rows") == 1, changed=F.col("url").isNotNull()).select(
        "seq", "user", "cnt"
    )


VISITS_COUNT_UPSERT_SQL = """
WITH r AS (SELECT seq, "user", url,
                  row_number() OVER (PARTITION BY "user" ORDER BY seq) AS rn,
                  count(url) OVER (PARTITION BY "user" ORDER BY seq) AS cnt
           FROM page_visits)
SELECT seq, "user", cnt FROM r WHERE rn = 1 OR url IS NOT NULL
"""


def visits_group_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null visited urls per user; a null user is one group."""
    v = read_table(spark, tables_dir, "page_visits")
    return v.groupBy("user").agg(F.count("url").alias("cnt"))


VISITS_GROUP_COUNT_SQL = 'SELECT "user", count(url) AS cnt FROM page_visits GROUP BY "user"'


def visits_lowest_two_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two least active users over the whole table, in batch."""
    return lowest_users(visits_group_count(spark, tables_dir), 2).select(
        F.col("rank").cast("int").alias("rank"), "user", "cnt"
    )


def visits_lowest_two_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the visits, publish add/delete messages of the two least active
    users once per micro-batch, and return what the messages fold to."""
    from rivulet.session import scratch_path
    from rivulet.streaming.changelog import fold_changes, run_lowest_visits_changelog
    from rivulet.streaming.runner import table_glob

    out = scratch_path(spark, "visits-lowest-two")
    run_lowest_visits_changelog(spark, table_glob(tables_dir, "page_visits"), out, n=2)
    return fold_changes(spark.read.parquet(f"{out}/changes"))


VISITS_LOWEST_TWO_CHANGELOG_SQL = """
SELECT CAST(row_number() OVER (ORDER BY cnt, "user" NULLS FIRST) AS INTEGER) AS rank, "user", cnt
FROM (SELECT "user", count(url) AS cnt FROM page_visits GROUP BY "user")
ORDER BY cnt, "user" NULLS FIRST LIMIT 2
"""
