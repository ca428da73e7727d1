"""Catalogue and rating jobs over a folder holding ``product_feed``, ``product_ratings`` and ``app_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trailmetrics.operators import applog, ratings
from trailmetrics.session import fresh_work_path
from trailmetrics.sources.sinks import publish_loaded, read_snapshot, write_snapshot
from trailmetrics.sources.tables import read_table, spread


def products(spark, tables_dir) -> DataFrame:
    return ratings.load_products(read_table(spark, tables_dir, "product_feed"))


def rating_rows(spark, tables_dir) -> DataFrame:
    return ratings.load_ratings(read_table(spark, tables_dir, "product_ratings"))


def rating_events(spark, tables_dir) -> DataFrame:
    return applog.extract_ratings(spread(read_table(spark, tables_dir, "app_log")))


def load_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products table, replacing the previous version; rejected lines are quarantined."""
    feed, read = read_table(spark, tables_dir, "product_feed"), Observation("products")
    ratings.rejected_products(feed).write.parquet(fresh_work_path(spark, "product-rejects"))
    return publish_loaded(ratings.load_products(feed, read), read, "products", tables_dir).select(*ratings.PRODUCT_COLUMNS)


def load_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings table, replacing the previous version."""
    read = Observation("ratings")
    loaded = ratings.load_ratings(read_table(spark, tables_dir, "product_ratings"), read)
    return publish_loaded(loaded, read, "ratings", tables_dir).select(*ratings.RATING_COLUMNS, "rated_ts")


def _written(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    base = fresh_work_path(spark, name)
    write_snapshot(df, base)
    return read_snapshot(spark, base).select(*df.columns)


def item_rating_counts(spark, tables_dir):
    return _written(ratings.item_rating_counts(rating_rows(spark, tables_dir)), spark, "rate_more")


def monthly_rating_counts(spark, tables_dir):
    return _written(ratings.monthly_rating_counts(rating_rows(spark, tables_dir)), spark, "recent_popular")


def item_average_scores(spark, tables_dir):
    return _written(ratings.item_average_scores(rating_rows(spark, tables_dir)), spark, "average_scores")


def rating_histogram(spark, tables_dir):
    return ratings.rating_histogram(rating_rows(spark, tables_dir))


def hot_items(spark, tables_dir, n: int = 10):
    return ratings.hot_items(ratings.monthly_rating_counts(rating_rows(spark, tables_dir)), n)


def most_rated_items(spark, tables_dir, n: int = 10):
    return ratings.most_rated_items(ratings.item_rating_counts(rating_rows(spark, tables_dir)), n)


def search_items_by_name(spark, tables_dir, pattern: str = "耳机"):
    return ratings.search_items_by_name(products(spark, tables_dir), pattern)


def upsert_ratings(spark, tables_dir):
    """New version of the ratings table after applying the streamed ratings."""
    out = ratings.upsert_ratings(rating_rows(spark, tables_dir), rating_events(spark, tables_dir))
    return _written(out, spark, "ratings_upserted")


def delete_by_keys(spark, tables_dir):
    """Ratings without the products that left the catalogue, as a new table version."""
    rows = rating_rows(spark, tables_dir).select(*ratings.RATING_COLUMNS)
    kept = ratings.keep_by_keys(rows, products(spark, tables_dir), ["product_id"])
    return _written(kept, spark, "ratings_pruned")


def lookup_by_keys(spark, tables_dir):
    rows = rating_rows(spark, tables_dir).select(*ratings.RATING_COLUMNS)
    keys = rating_events(spark, tables_dir).where(F.col("domain") == "product").select(
        "user_id", F.col("item_id").alias("product_id")
    )
    return ratings.keep_by_keys(rows, keys, ["user_id", "product_id"])


def user_rated_items(spark, tables_dir):
    return ratings.user_rated_items(rating_rows(spark, tables_dir), products(spark, tables_dir))


def recent_ratings(spark, tables_dir, k: int = 20):
    history = ratings.rating_history(rating_rows(spark, tables_dir), rating_events(spark, tables_dir))
    return ratings.recent_ratings(history, k)


def stream_extract_ratings_batch(spark, tables_dir):
    return rating_events(spark, tables_dir)


# ---- reference SQL (DuckDB, over views named as the input tables) ---------------

LOADED_RATINGS_SQL = """
SELECT user_id, product_id, score, rated_at FROM product_ratings
WHERE score IS NOT NULL AND isfinite(score)
"""

RATING_COUNTS_SQL = f"""
WITH r AS ({LOADED_RATINGS_SQL}) SELECT product_id, count(*)::BIGINT AS ratings FROM r GROUP BY product_id
"""

MONTHLY_RATING_COUNTS_SQL = f"""
WITH r AS ({LOADED_RATINGS_SQL})
SELECT CAST(strftime(make_timestamp(rated_at * 1000000), '%Y%m') AS INTEGER) AS month, product_id,
       count(*)::BIGINT AS ratings
FROM r GROUP BY 1, 2
"""

AVERAGE_SCORES_SQL = f"""
WITH r AS ({LOADED_RATINGS_SQL})
SELECT product_id, avg(score)::DOUBLE AS avg_score, count(*)::BIGINT AS ratings FROM r GROUP BY product_id
"""

RATING_HISTOGRAM_SQL = f"""
WITH r AS ({LOADED_RATINGS_SQL}), b AS (SELECT user_id, floor(score * 2 + 0.5) AS bin FROM r)
SELECT user_id, {", ".join(f"count(*) FILTER (WHERE bin = {i})::BIGINT AS b{i:02d}" for i in range(11))}
FROM b GROUP BY user_id
"""

HOT_ITEMS_SQL = f"""
WITH m AS ({MONTHLY_RATING_COUNTS_SQL})
SELECT * FROM (SELECT row_number() OVER (ORDER BY month DESC, ratings DESC, product_id)::INT AS rank,
                      month, product_id, ratings FROM m) WHERE rank <= 10
"""

MOST_RATED_SQL = f"""
WITH c AS ({RATING_COUNTS_SQL})
SELECT * FROM (SELECT row_number() OVER (ORDER BY ratings DESC, product_id)::INT AS rank, product_id, ratings FROM c)
WHERE rank <= 10
"""

_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"

LOADED_PRODUCTS_SQL = f"""
WITH f AS (SELECT string_split(line, '^') AS f FROM product_feed),
v AS (
  SELECT TRY_CAST(trim(f[1], {_WS}) AS BIGINT) AS product_id, trim(f[2], {_WS}) AS name, trim(f[5], {_WS}) AS image_url,
         list_filter(list_transform(string_split(f[6], '|'), lambda x: trim(x, {_WS})), lambda x: x <> '') AS categories,
         list_filter(list_transform(string_split(f[7], '|'), lambda x: trim(x, {_WS})), lambda x: x <> '') AS tags
  FROM f WHERE len(f) = 7 AND regexp_full_match(trim(f[1], {_WS}), '[+-]?[0-9]+')
)
SELECT product_id, arg_min(name, name) AS name, arg_min(image_url, name) AS image_url,
       arg_min(categories, name) AS categories, arg_min(tags, name) AS tags
FROM v WHERE product_id IS NOT NULL GROUP BY product_id
"""

PRODUCTS_BY_NAME_SQL = f"""
WITH p AS ({LOADED_PRODUCTS_SQL}) SELECT product_id, name FROM p WHERE regexp_matches(name, '耳机')
"""

STREAMED_RATINGS_SQL = r"""
WITH l AS (
  SELECT msg_offset, value, strpos(value, 'PRODUCT_RATING_PREFIX:') AS p, strpos(value, 'MOVIE_RATING_PREFIX:') AS m
  FROM app_log
),
d AS (
  SELECT msg_offset,
         CASE WHEN p > 0 AND (m = 0 OR p < m) THEN 'product' WHEN m > 0 THEN 'movie' END AS domain,
         CASE WHEN p > 0 AND (m = 0 OR p < m) THEN substr(value, p + 22) WHEN m > 0 THEN substr(value, m + 20) END AS rest
  FROM l
),
f AS (SELECT msg_offset, domain, string_split(trim(rest, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '|') AS f
      FROM d WHERE domain IS NOT NULL)
SELECT msg_offset, domain, TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS item_id,
       TRY_CAST(f[3] AS DOUBLE) AS score, TRY_CAST(f[4] AS BIGINT) AS rated_at
FROM f
WHERE len(f) = 4 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[2], '[+-]?[0-9]+')
  AND regexp_full_match(f[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND regexp_full_match(f[4], '[+-]?[0-9]+')
  AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
"""

UPSERTED_RATINGS_SQL = f"""
WITH h AS (
  SELECT user_id, product_id, score, rated_at FROM ({LOADED_RATINGS_SQL})
  UNION ALL
  SELECT user_id, item_id, score, rated_at FROM ({STREAMED_RATINGS_SQL}) WHERE domain = 'product'
)
SELECT user_id, product_id, arg_max(score, (rated_at, score)) AS score, min(rated_at) AS first_rated_at
FROM h GROUP BY user_id, product_id
"""

RATINGS_OF_LISTED_PRODUCTS_SQL = f"""
SELECT r.user_id, r.product_id, r.score, r.rated_at FROM ({LOADED_RATINGS_SQL}) r
WHERE r.product_id IN (SELECT product_id FROM ({LOADED_PRODUCTS_SQL}))
"""

RATINGS_RATED_AGAIN_SQL = f"""
SELECT r.user_id, r.product_id, r.score, r.rated_at FROM ({LOADED_RATINGS_SQL}) r
WHERE (r.user_id, r.product_id) IN (SELECT (user_id, item_id) FROM ({STREAMED_RATINGS_SQL}) WHERE domain = 'product')
"""

USER_RATED_ITEMS_SQL = f"""
SELECT r.user_id, r.product_id, p.name, p.categories, r.score, r.rated_at
FROM ({LOADED_RATINGS_SQL}) r JOIN ({LOADED_PRODUCTS_SQL}) p ON r.product_id = p.product_id
"""

RECENT_RATINGS_SQL = f"""
WITH h AS (
  SELECT user_id, product_id, score, rated_at, 0 AS from_stream, NULL::BIGINT AS msg_offset FROM ({LOADED_RATINGS_SQL})
  UNION ALL
  SELECT user_id, item_id, score, rated_at, 1, msg_offset FROM ({STREAMED_RATINGS_SQL}) WHERE domain = 'product'
),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, from_stream, msg_offset DESC NULLS LAST,
                                    product_id, score DESC)::INT AS position FROM h)
SELECT user_id, position, product_id, score, rated_at FROM r WHERE position <= 20
"""
