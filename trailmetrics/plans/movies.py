"""Movie jobs over a folder holding ``movies``, ``movie_tags`` and ``app_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailmetrics.operators import movies as mv
from trailmetrics.plans.catalog import rating_events
from trailmetrics.session import fresh_work_path, inputs_fingerprint, path_exists, work_path
from trailmetrics.sources.sinks import write_marker
from trailmetrics.sources.tables import read_table, table_path

DEFAULT_TEXT_QUERIES = ["winter storm", "secret garden", "the last journey"]
DEFAULT_GENRE_QUERIES = ["drama", "comdy", "scifi", "war"]


def _movies(spark, tables_dir):
    return read_table(spark, tables_dir, "movies")


def newest_movies(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return mv.newest_movies(_movies(spark, tables_dir), n)


def top_items_by_category(spark, tables_dir, n: int = 10):
    averages = mv.movie_average_scores(rating_events(spark, tables_dir))
    return mv.top_items_by_category(_movies(spark, tables_dir), averages, n)


def append_item_tags(spark, tables_dir):
    """Movies with their tag text, written as the updated movie documents."""
    out = mv.append_item_tags(_movies(spark, tables_dir), read_table(spark, tables_dir, "movie_tags"))
    path = fresh_work_path(spark, "movie_tags_text")
    out.write.parquet(path)
    return spark.read.parquet(path).select("movie_id", "tags")


def text_search(spark, tables_dir, queries: list[str] | None = None, n: int = 100):
    """Movies that fit each query, from a term index that is stored once per version of the catalogue."""
    index = work_path(spark, "movie_terms", inputs_fingerprint([table_path(tables_dir, "movies")]))
    if not path_exists(spark, f"{index}/_READY"):
        mv.write_term_index(_movies(spark, tables_dir), index)
        write_marker(spark, f"{index}/_READY")
    return mv.search_term_index(spark, index, queries or DEFAULT_TEXT_QUERIES, n)


def more_like_this(spark, tables_dir, seeds: DataFrame | None = None, n: int = 10):
    if seeds is None:
        seeds = mv.most_tagged_movies(read_table(spark, tables_dir, "movie_tags"), 5)
    return mv.more_like_this(_movies(spark, tables_dir), seeds, n)


def fuzzy_category_search(spark, tables_dir, queries: list[str] | None = None, n: int = 100):
    return mv.fuzzy_category_search(_movies(spark, tables_dir), queries or DEFAULT_GENRE_QUERIES, n)


# ---- reference SQL (DuckDB, over views named as the input tables) ---------------

NEWEST_MOVIES_SQL = """
WITH m AS (SELECT movie_id, name, TRY_CAST(try_strptime(issue, '%Y-%m-%d') AS DATE) AS issue FROM movies)
SELECT * FROM (SELECT row_number() OVER (ORDER BY issue DESC, movie_id)::INT AS rank, movie_id, name, issue
               FROM m WHERE issue IS NOT NULL) WHERE rank <= 10
"""

_MOVIE_GENRES = """
SELECT DISTINCT movie_id, g AS genre FROM (
  SELECT movie_id, unnest(list_filter(list_transform(string_split(coalesce(genres, ''), '|'),
                                                     lambda x: trim(x, ' ' || chr(9) || chr(10) || chr(13))), lambda x: x <> '')) AS g
  FROM movies)
"""

_MOVIE_AVERAGES = """
SELECT TRY_CAST(f[2] AS BIGINT) AS movie_id, avg(TRY_CAST(f[3] AS DOUBLE)) AS avg_score FROM (
  SELECT string_split(trim(substr(value, strpos(value, 'MOVIE_RATING_PREFIX:') + 20), ' ' || chr(9)), '|') AS f
  FROM app_log
  WHERE strpos(value, 'MOVIE_RATING_PREFIX:') > 0
    AND (strpos(value, 'PRODUCT_RATING_PREFIX:') = 0 OR strpos(value, 'MOVIE_RATING_PREFIX:') < strpos(value, 'PRODUCT_RATING_PREFIX:'))
)
WHERE len(f) = 4 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[2], '[+-]?[0-9]+')
  AND regexp_full_match(f[3], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') AND regexp_full_match(f[4], '[+-]?[0-9]+')
GROUP BY 1
"""

GENRE_CHARTS_SQL = f"""
WITH g AS ({_MOVIE_GENRES}), a AS ({_MOVIE_AVERAGES}),
r AS (SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY avg_score DESC, g.movie_id)::INT AS rank,
             g.movie_id, avg_score FROM g JOIN a ON g.movie_id = a.movie_id)
SELECT * FROM r WHERE rank <= 10
"""

MOVIE_TAG_TEXT_SQL = """
SELECT m.movie_id, coalesce(string_agg(t.tag, '|' ORDER BY t.tagged_at, t.user_id, t.tag), '') AS tags
FROM movies m LEFT JOIN movie_tags t ON m.movie_id = t.movie_id GROUP BY m.movie_id
"""

FUZZY_GENRE_MATCHES_SQL = f"""
WITH g AS ({_MOVIE_GENRES}),
q AS (SELECT * FROM (VALUES ('drama', 1), ('comdy', 1), ('scifi', 1), ('war', 1)) v(query, k)),
d AS (SELECT query, movie_id, min(levenshtein(lower(genre), lower(query)))::INT AS distance FROM g, q
      WHERE levenshtein(lower(genre), lower(query)) <=
            CASE WHEN length(query) <= 2 THEN 0 WHEN length(query) <= 5 THEN 1 ELSE 2 END
      GROUP BY query, movie_id)
SELECT * FROM (SELECT query, row_number() OVER (PARTITION BY query ORDER BY distance, movie_id)::INT AS rank, movie_id, distance
               FROM d) WHERE rank <= 100
"""

BM25_SEARCH_SQL = r"""
WITH fields AS (
  SELECT movie_id, 'name' AS field, regexp_extract_all(lower(coalesce(name, '')), '[\p{L}\p{Nd}]+') AS toks FROM movies
  UNION ALL
  SELECT movie_id, 'description', regexp_extract_all(lower(coalesce(description, '')), '[\p{L}\p{Nd}]+') FROM movies
),
n AS (SELECT count(*) AS n FROM movies),
avgdl AS (SELECT field, avg(len(toks)) AS avgdl FROM fields GROUP BY field),
post AS (SELECT movie_id, field, len(toks) AS dl, unnest(toks) AS term FROM fields),
tf AS (SELECT movie_id, field, dl, term, count(*) AS tf FROM post GROUP BY ALL),
df AS (SELECT field, term, count(*) AS df FROM tf GROUP BY ALL),
q AS (SELECT DISTINCT query, unnest(regexp_extract_all(lower(query), '[\p{L}\p{Nd}]+')) AS term
      FROM (VALUES ('winter storm'), ('secret garden'), ('the last journey')) v(query)),
s AS (
  SELECT q.query, tf.movie_id, tf.field,
         sum(ln(1 + (n.n - df.df + 0.5) / (df.df + 0.5)) * tf.tf * 2.2 / (tf.tf + 1.2 * (1 - 0.75 + 0.75 * tf.dl / avgdl.avgdl))) AS s
  FROM q JOIN tf ON q.term = tf.term JOIN df ON df.field = tf.field AND df.term = tf.term
       JOIN avgdl ON avgdl.field = tf.field, n
  GROUP BY ALL
),
b AS (SELECT query, movie_id, max(s) AS score FROM s GROUP BY ALL HAVING max(s) > 0)
SELECT * FROM (SELECT query, row_number() OVER (PARTITION BY query ORDER BY score DESC, movie_id)::INT AS rank, movie_id, score
               FROM b) WHERE rank <= 100
"""
