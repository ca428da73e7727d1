"""Catalogue and rating jobs: loading, statistics, popularity lists, upserts and lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from trailmetrics.functions.text import strip_ws
from trailmetrics.functions.timeparts import utc_day_from_seconds, year_month_int
from trailmetrics.operators.batch import top_n
from trailmetrics.sources.tables import spread

PRODUCT_COLUMNS = ["product_id", "name", "image_url", "categories", "tags"]
RATING_COLUMNS = ["user_id", "product_id", "score", "rated_at"]


def _split_list(text: Column) -> Column:
    """'|'-joined text as an array of stripped, non-empty elements."""
    parts = F.transform(F.split(F.coalesce(text, F.lit("")), r"\|", -1), lambda x: strip_ws(x))
    return F.filter(parts, lambda x: x != "")


def parse_product_lines(feed: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed product fields plus ``reason`` (NULL when the line is valid)."""
    fields = F.split(F.col(line_col), r"\^", -1)
    staged = spread(feed).withColumn("_f", fields)

    def field(i):
        return F.try_element_at(F.col("_f"), F.lit(i))

    id_text = strip_ws(field(1))
    staged = staged.select(
        "*",
        F.when(id_text.rlike(r"^[+-]?\d+\z"), id_text.try_cast("bigint")).alias("product_id"),
        strip_ws(field(2)).alias("name"),
        strip_ws(field(5)).alias("image_url"),
        _split_list(field(6)).alias("categories"),
        _split_list(field(7)).alias("tags"),
    )
    reason = F.when(F.size("_f") != 7, F.lit("field_count")).when(F.col("product_id").isNull(), F.lit("bad_id"))
    return staged.withColumn("reason", reason).drop("_f")


def load_products(feed: DataFrame, observation: Observation | None = None) -> DataFrame:
    """One row per product id; among duplicate ids the smallest stripped name wins."""
    parsed = parse_product_lines(feed)
    if observation is not None:
        parsed = parsed.observe(observation, F.count_if(F.col("reason").isNull()).alias("kept"), F.count_if(F.col("reason").isNotNull()).alias("dropped"))
    valid = parsed.where(F.col("reason").isNull())
    best = valid.groupBy("product_id").agg(F.min(F.struct("name", "image_url", "categories", "tags")).alias("_p"))
    return best.select("product_id", "_p.name", "_p.image_url", "_p.categories", "_p.tags")


def rejected_products(feed: DataFrame) -> DataFrame:
    return parse_product_lines(feed).where(F.col("reason").isNotNull()).select("line", "reason")


def load_ratings(raw: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Rating rows with a finite score, repeats kept, plus ``rated_ts``."""
    finite = F.col("score").isNotNull() & ~F.isnan("score") & (F.abs("score") != float("inf"))
    staged = raw.withColumn("_ok", F.coalesce(finite, F.lit(False)))
    if observation is not None:
        staged = staged.observe(observation, F.count_if("_ok").alias("kept"), F.count_if(~F.col("_ok")).alias("dropped"))
    return staged.where("_ok").select(*RATING_COLUMNS, F.timestamp_seconds("rated_at").alias("rated_ts"))


def item_rating_counts(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("product_id").agg(F.count(F.lit(1)).alias("ratings"))


def monthly_rating_counts(ratings: DataFrame) -> DataFrame:
    month = year_month_int(utc_day_from_seconds(F.col("rated_at")))
    return ratings.groupBy(month.alias("month"), "product_id").agg(F.count(F.lit(1)).alias("ratings"))


def item_average_scores(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("product_id").agg(F.avg("score").alias("avg_score"), F.count(F.lit(1)).alias("ratings"))


HISTOGRAM_BINS = [f"b{i:02d}" for i in range(11)]


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Per user, counts in bins floor(score * 2 + 0.5) = 0..10; other bins are ignored."""
    binned = ratings.withColumn("_bin", F.floor(F.col("score") * 2 + 0.5))
    return binned.groupBy("user_id").agg(*[F.count_if(F.col("_bin") == i).alias(b) for i, b in enumerate(HISTOGRAM_BINS)])


def hot_items(monthly: DataFrame, n: int = 10) -> DataFrame:
    """First n of (month desc, ratings desc, product asc): the latest months' most rated."""
    order = [F.desc("month"), F.desc("ratings"), F.asc("product_id")]
    return top_n(monthly, order, n).select("rank", "month", "product_id", "ratings")


def most_rated_items(counts: DataFrame, n: int = 10) -> DataFrame:
    return top_n(counts, [F.desc("ratings"), F.asc("product_id")], n).select("rank", "product_id", "ratings")


def search_items_by_name(products: DataFrame, pattern: str = "耳机") -> DataFrame:
    """Products whose name contains a match of the regular expression (unanchored, case-sensitive)."""
    return products.where(F.col("name").rlike(pattern)).select("product_id", "name")


def rating_history(ratings: DataFrame, stream: DataFrame | None, domain: str = "product") -> DataFrame:
    """File ratings and the streamed ratings of one ``domain`` as one history with an order key.

    Columns: user_id, product_id (the rated item), score, rated_at, from_stream, msg_offset.
    """
    history = ratings.select(*RATING_COLUMNS, F.lit(False).alias("from_stream"), F.lit(None).cast("bigint").alias("msg_offset"))
    if stream is not None:
        streamed = stream.where(F.col("domain") == domain).select(
            "user_id", F.col("item_id").alias("product_id"), "score", "rated_at",
            F.lit(True).alias("from_stream"), "msg_offset",
        )
        history = history.unionByName(streamed)
    return history


def upsert_ratings(ratings: DataFrame, stream: DataFrame) -> DataFrame:
    """One row per (user, product): the score of the latest rating (ties: larger score), first time kept."""
    history = rating_history(ratings, stream)
    return history.groupBy("user_id", "product_id").agg(
        F.max_by("score", F.struct("rated_at", "score")).alias("score"),
        F.min("rated_at").alias("first_rated_at"),
    )


def delete_by_keys(table: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``table`` whose key is not in ``keys``."""
    return table.join(keys.select(*on).distinct(), on, "left_anti").select(*table.columns)


def keep_by_keys(table: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``table`` whose key is in ``keys`` (repeats of ``table`` kept)."""
    return table.join(keys.select(*on).distinct(), on, "left_semi").select(*table.columns)


def user_rated_items(ratings: DataFrame, products: DataFrame) -> DataFrame:
    return ratings.join(products.select("product_id", "name", "categories"), "product_id").select(
        "user_id", "product_id", "name", "categories", "score", "rated_at"
    )


def recent_ratings(history: DataFrame, k: int = 20) -> DataFrame:
    """Each user's latest k rating events, newest first.

    Order: rated_at desc, file rows before stream rows, msg_offset desc, product
    asc.  The row_number filter lets Spark keep only k rows per user in each task
    before the shuffle, so a user with a large share of ratings stays cheap.
    """
    w = Window.partitionBy("user_id").orderBy(
        F.desc("rated_at"), F.asc("from_stream"), F.desc_nulls_last("msg_offset"), F.asc("product_id"), F.desc("score")
    )
    ranked = history.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= k)
    return ranked.select("user_id", "position", "product_id", "score", "rated_at")
