"""Recommendation jobs over a folder holding ratings, the catalogue feed and the application log.

The factor model is trained once per input version and saved under the shared
work folder; the jobs that need factors load it instead of retraining.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmetrics.operators import recommend
from trailmetrics.operators.ratings import item_average_scores, rating_history, recent_ratings
from trailmetrics.plans.catalog import (LOADED_PRODUCTS_SQL, LOADED_RATINGS_SQL, products, rating_events,
                                       rating_rows)
from trailmetrics.session import fresh_work_path, inputs_fingerprint, path_exists, work_path
from trailmetrics.sources.sinks import published_path, write_marker, write_snapshot
from trailmetrics.sources.tables import table_path


def factor_model(spark: SparkSession, tables_dir: str) -> recommend.FactorModel:
    """The stored model of the product ratings."""
    path = work_path(spark, "als_model", inputs_fingerprint([table_path(tables_dir, "product_ratings")]))
    return _stored_model(spark, path, lambda: rating_rows(spark, tables_dir))


def movie_factor_model(spark: SparkSession, tables_dir: str) -> recommend.FactorModel:
    """The stored model of the movie ratings in the application log; movies take the place of products."""
    path = work_path(spark, "movie_als_model", inputs_fingerprint([table_path(tables_dir, "app_log")]))
    return _stored_model(spark, path, lambda: rating_events(spark, tables_dir).where("domain = 'movie'").select(
        "user_id", F.col("item_id").alias("product_id"), "score"))


def _stored_model(spark: SparkSession, path: str, ratings: Callable[[], DataFrame]) -> recommend.FactorModel:
    """The model at ``path``, trained if needed. It counts as stored once its marker is written, last of all."""
    if not path_exists(spark, f"{path}/_READY"):
        rows = ratings()
        for column, name in (("user_id", "users"), ("product_id", "products")):
            recommend.dense_ids(rows.select(column)).write.mode("overwrite").parquet(f"{path}/{name}")
        trained = recommend.train_als(rows, *(spark.read.parquet(f"{path}/{name}") for name in ("users", "products")))
        trained.model.write().overwrite().save(f"{path}/factors")
        write_marker(spark, f"{path}/_READY")
    return recommend.FactorModel(ALSModel.load(f"{path}/factors"), spark.read.parquet(f"{path}/users"), spark.read.parquet(f"{path}/products"))


def _publish_lists(spark: SparkSession, tables_dir: str, name: str, ranked: DataFrame, owner: str = "product_id", item: str = "other_id",
                   score: str = "sim") -> DataFrame:
    """Replace the published table ``name`` by one list per owner, and read back the version just written."""
    version = write_snapshot(recommend.publish_lists(ranked, owner, item, score), published_path(spark, name, tables_dir))
    return spark.read.parquet(version)


def _ranked(sims: DataFrame) -> DataFrame:
    return sims.withColumn("rank", F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("sim"), F.asc("other_id"))))


def item_similarity(spark: SparkSession, tables_dir: str, min_sim: float = 0.4) -> DataFrame:
    """Stored factor-similarity pairs for this input (computed once)."""
    path = work_path(spark, "als_similarity", inputs_fingerprint([table_path(tables_dir, "product_ratings")]),
                     f"min_sim={min_sim}")
    if not path_exists(spark, f"{path}/_SUCCESS"):
        factors = recommend.als_factors(factor_model(spark, tables_dir))
        recommend.item_factor_similarity(factors, min_sim).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def als_factors(spark, tables_dir):
    return recommend.als_factors(factor_model(spark, tables_dir))


def als_user_recommendations(spark, tables_dir, k: int = 20):
    """Top-k lists per user, published as one list per user; the long form is returned."""
    recs = recommend.als_user_recommendations(factor_model(spark, tables_dir), k)
    lists = _publish_lists(spark, tables_dir, "user_recommendations", recs, "owner_id", "product_id", "score")
    return recommend.top_of_lists(lists, k).select("owner_id", "rank", "product_id", "score")


def als_item_similarity(spark, tables_dir, min_sim: float = 0.4):
    """Product pairs with similar factors, published as one list per product as well."""
    sims = item_similarity(spark, tables_dir, min_sim).select("product_id", "other_id", "sim")
    _publish_lists(spark, tables_dir, "factor_similarity", _ranked(sims))
    return sims


def tag_tfidf(spark, tables_dir):
    return recommend.tag_tfidf(products(spark, tables_dir))


def content_item_similarity(spark, tables_dir, min_sim: float = 0.4):
    """Item pairs with similar tags, published as one list per product as well."""
    pairs = fresh_work_path(spark, "content_pairs")
    recommend.content_item_similarity(recommend.tag_tfidf(products(spark, tables_dir)), min_sim).write.parquet(pairs)
    sims = spark.read.schema("product_id long, other_id long, sim double").parquet(pairs)
    _publish_lists(spark, tables_dir, "content_similarity", _ranked(sims))
    return sims


def cooccurrence_similarity(spark, tables_dir, k: int = 10):
    """Each product's k nearest by co-rating, published as one list per product as well."""
    path = fresh_work_path(spark, "cooccurrence")
    ranked = recommend.cooccurrence_similarity(rating_rows(spark, tables_dir), k)
    ranked.write.parquet(path)
    ranked = spark.read.schema(ranked.schema).parquet(path)
    _publish_lists(spark, tables_dir, "cooccurrence", ranked)
    return ranked


def publish_recommendations(spark, tables_dir):
    """Item-CF lists published as one row per product, replacing the previous table."""
    ranked = recommend.cooccurrence_similarity(rating_rows(spark, tables_dir))
    return _publish_lists(spark, tables_dir, "cooccurrence", ranked).select("owner_id", "recs")


def top_recommendations(spark, tables_dir, n: int = 5):
    return recommend.top_of_lists(publish_recommendations(spark, tables_dir), n)


def hydrate_recommendations(spark, tables_dir):
    rows = rating_rows(spark, tables_dir)
    ranked = recommend.cooccurrence_similarity(rows)
    return recommend.hydrate(ranked, products(spark, tables_dir), item_average_scores(rows))


def hybrid_recommendations(spark, tables_dir, n: int = 10):
    """The n best of three lists per product. They lie among the n best of each list, so no more pairs are kept."""
    weights = recommend.HYBRID_WEIGHTS
    lists = {
        "als": recommend.item_factor_similarity(als_factors(spark, tables_dir), most=n, weight=weights["als"]),
        "content": recommend.content_item_similarity(recommend.tag_tfidf(products(spark, tables_dir)), most=n, weight=weights["content"]),
        "itemcf": recommend.cooccurrence_similarity(rating_rows(spark, tables_dir)).select("product_id", "other_id", "sim"),
    }
    return recommend.hybrid(lists, n)


def _history(spark, tables_dir):
    return rating_history(rating_rows(spark, tables_dir), rating_events(spark, tables_dir))


def _trigger_neighbours(spark, tables_dir, triggers, history, k: int = 20, min_sim: float = 0.4) -> DataFrame:
    """Factor-similarity rows of the triggered products only, as many as can matter, computed from the unit factors."""
    return recommend.neighbours_of(recommend.needed_neighbours(triggers, history, k), product_unit_factors(spark, tables_dir), min_sim)


def unrated_candidates(spark, tables_dir, k: int = 20):
    history = _history(spark, tables_dir)
    triggers = recommend.latest_stream_ratings(history.where("from_stream"))
    return recommend.unrated_candidates(triggers, _trigger_neighbours(spark, tables_dir, triggers, history, k), history, k)


def product_unit_factors(spark, tables_dir) -> DataFrame:
    return recommend.unit_factors(recommend.als_factors(factor_model(spark, tables_dir)))


def movie_unit_factors(spark, tables_dir) -> DataFrame:
    return recommend.unit_factors(recommend.als_factors(movie_factor_model(spark, tables_dir)))


def score_candidates(spark, tables_dir, min_sim: float = 0.4):
    history = _history(spark, tables_dir)
    triggers = recommend.latest_stream_ratings(history.where("from_stream"))
    candidates = recommend.unrated_candidates(triggers, _trigger_neighbours(spark, tables_dir, triggers, history), history)
    return recommend.score_candidates(candidates, recent_ratings(history, 20), min_sim=min_sim,
                                      unit=product_unit_factors(spark, tables_dir))


def recommender_backtest(spark, tables_dir, holdout_days: int = 30, n: int = 10):
    return recommend.backtest(rating_rows(spark, tables_dir), holdout_days, n)


# ---- reference SQL (DuckDB, over views named as the input tables) ---------------

ITEM_COOCCURRENCE_SQL = f"""
WITH r AS ({LOADED_RATINGS_SQL}),
n AS (SELECT product_id, count(*) AS n FROM r GROUP BY product_id),
c AS (SELECT user_id, product_id, count(*) AS c FROM r GROUP BY user_id, product_id),
co AS (SELECT x.product_id AS a, y.product_id AS b, sum(x.c * y.c) AS co
       FROM c x JOIN c y ON x.user_id = y.user_id AND x.product_id <> y.product_id GROUP BY 1, 2),
s AS (SELECT a, b, co, co / sqrt(na.n * nb.n) AS sim FROM co JOIN n na ON na.product_id = a JOIN n nb ON nb.product_id = b),
k AS (SELECT a, b, co, sim, row_number() OVER (PARTITION BY a ORDER BY sim DESC, b) AS rank FROM s)
SELECT a AS product_id, rank::INT AS rank, b AS other_id, co::BIGINT AS co, sim FROM k WHERE rank <= 10
"""

TAG_TFIDF_SQL = f"""
WITH p AS ({LOADED_PRODUCTS_SQL}),
n AS (SELECT count(*) AS n FROM p),
t AS (SELECT product_id, unnest(regexp_split_to_array(lower(array_to_string(tags, ' ')), '\\s+')) AS term
      FROM p WHERE len(tags) > 0),
tf AS (SELECT product_id, term, count(*) AS tf FROM t WHERE term <> '' GROUP BY ALL),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term)
SELECT tf.product_id, tf.term, tf.tf::BIGINT AS tf, df.df::BIGINT AS df, tf.tf * ln((n.n + 1) / (df.df + 1)) AS weight
FROM tf JOIN df ON tf.term = df.term, n
"""
