"""Search-log jobs over a folder holding ``search_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from trailmetrics.operators import search
from trailmetrics.sources.sinks import publish_loaded
from trailmetrics.sources.tables import read_table


def _searches(spark, tables_dir):
    return search.load_search_log(read_table(spark, tables_dir, "search_log"))


def load_search_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The searches table, replacing the previous version."""
    read = Observation("searches")
    return publish_loaded(search.load_search_log(read_table(spark, tables_dir, "search_log"), read), read, "searches", tables_dir)


def keyword_counts(spark, tables_dir):
    return search.keyword_counts(_searches(spark, tables_dir))


def top_keywords(spark, tables_dir, n: int = 10):
    return search.top_keywords(search.keyword_counts(_searches(spark, tables_dir)), n)


def clicks_per_user_query(spark, tables_dir):
    return search.clicks_per_user_query(_searches(spark, tables_dir))


def click_count_summary(spark, tables_dir):
    return search.click_count_summary(search.clicks_per_user_query(_searches(spark, tables_dir)))


def searches_per_hour(spark, tables_dir):
    return search.searches_per_hour(_searches(spark, tables_dir)).select("hour", "searches", "rank")


def approx_top_keywords(spark, tables_dir, n: int = 100):
    return search.approx_top_keywords(_searches(spark, tables_dir), n)


# ---- reference SQL (DuckDB, over views named as the input tables) ---------------

LOADED_SEARCHES_SQL = r"""
WITH s AS (SELECT trim(value, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS v FROM search_log),
f AS (SELECT CASE WHEN v = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(v, '\s+') END AS f FROM s)
SELECT f[1] AS query_time, f[2] AS user_id, regexp_replace(f[3], '^\[(.*)\]$', '\1') AS query,
       TRY_CAST(f[4] AS INTEGER) AS result_rank, TRY_CAST(f[5] AS INTEGER) AS click_rank, f[6] AS url
FROM f
WHERE len(f) = 6 AND regexp_full_match(f[4], '[+-]?[0-9]+') AND regexp_full_match(f[5], '[+-]?[0-9]+')
  AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL
"""

KEYWORD_COUNTS_SQL = f"""
WITH s AS ({LOADED_SEARCHES_SQL}),
t AS (SELECT unnest(regexp_extract_all(query, '[\\p{{L}}\\p{{Nd}}]+')) AS term FROM s
      WHERE trim(query, ' ' || chr(9)) <> '')
SELECT term, count(*)::BIGINT AS occurrences FROM t GROUP BY term
"""

TOP_KEYWORDS_SQL = f"""
WITH k AS ({KEYWORD_COUNTS_SQL})
SELECT * FROM (SELECT row_number() OVER (ORDER BY occurrences DESC, term)::INT AS rank, term, occurrences FROM k)
WHERE rank <= 10
"""

CLICKS_PER_USER_QUERY_SQL = f"""
WITH s AS ({LOADED_SEARCHES_SQL})
SELECT user_id, query, count(*)::BIGINT AS clicks FROM s GROUP BY user_id, query
"""

CLICK_SUMMARY_SQL = f"""
WITH c AS ({CLICKS_PER_USER_QUERY_SQL})
SELECT max(clicks)::BIGINT AS max_clicks, min(clicks)::BIGINT AS min_clicks, avg(clicks)::DOUBLE AS avg_clicks FROM c
"""

SEARCHES_PER_HOUR_SQL = f"""
WITH s AS ({LOADED_SEARCHES_SQL}),
h AS (SELECT substr(query_time, 1, 2) AS hour, count(*)::BIGINT AS searches FROM s GROUP BY 1)
SELECT hour, searches, row_number() OVER (ORDER BY searches DESC, hour)::INT AS rank FROM h
"""
