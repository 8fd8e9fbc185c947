"""What visitors search for, and whether they find it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.scan import Running, running_aggregates
from rivulet.sources.tables import read_table

SEARCH, PRODUCT_PAGE = "./search?q=", "./prod?id="
HALF_HOUR_US = 30 * 60 * 1_000_000

#: For SQL callers: the different terms of a search url, one row each.
SEARCH_TERMS_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION search_terms(url STRING) RETURNS TABLE (term STRING)
RETURN SELECT term FROM explode(array_distinct(split(substring(url, {len(SEARCH) + 1}), '[+]'))) AS t(term)
WHERE startswith(url, '{SEARCH}') AND term <> ''
"""


def search_term_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each term: the searches, their users, and how many searches led their
    user to a product page within 30 minutes."""
    visits = read_table(spark, tables_dir, "page_visits")
    is_search, is_page = F.col("url").startswith(SEARCH), F.col("url").startswith(PRODUCT_PAGE)
    us = F.unix_micros("visit_ts")
    # from the last visit back, the last product page seen is the next one in time
    rows = visits.where(is_search | is_page).select("user", "url", is_search.alias("is_search"), (-us).alias("back"), (-F.col("seq")).alias("nr"))
    page = Running("page", "last", F.when(~F.col("is_search"), -F.col("back")))
    found = running_aggregates(rows, ["user"], ["back", "nr"], F.floor(F.col("back") / (2 * HALF_HOUR_US)), [page]).where("is_search")
    success = F.col("user").isNotNull() & (F.col("page") + F.col("back") <= HALF_HOUR_US)
    searches = found.select("user", "url", F.coalesce(success, F.lit(False)).alias("success"))
    spark.sql(SEARCH_TERMS_FUNCTION)
    counted = "SELECT term, count(*) AS searches, count(DISTINCT user) AS users, count_if(success) AS successes"
    return spark.sql(counted + " FROM {searches} AS s, LATERAL search_terms(s.url) GROUP BY term", searches=searches)


SEARCH_TERM_SUCCESS_SQL = f"""
WITH s AS (
  SELECT *, EXISTS (
    SELECT 1 FROM page_visits p WHERE p."user" = v."user" AND starts_with(p.url, '{PRODUCT_PAGE}')
    AND (p.visit_ts, p.seq) > (v.visit_ts, v.seq) AND p.visit_ts <= v.visit_ts + INTERVAL 30 MINUTE
  ) AS success
  FROM page_visits v WHERE starts_with(url, '{SEARCH}')
), t AS (
  SELECT seq, "user", success, unnest(list_distinct(string_split(url[{len(SEARCH) + 1}:], '+'))) AS term FROM s
)
SELECT term, count(*) AS searches, count(DISTINCT "user") AS users, count(*) FILTER (success) AS successes
FROM t WHERE term <> '' GROUP BY term
"""
