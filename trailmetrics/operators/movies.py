"""Movie catalogue jobs: newest titles, genre charts, tags, text search and fuzzy genre match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmetrics.functions.text import strip_ws, word_runs
from trailmetrics.operators.batch import top_n
from trailmetrics.operators.recommend import sparse_cosine_pairs


def newest_movies(movies: DataFrame, n: int = 10) -> DataFrame:
    """The n movies with the latest ISO release date; unreadable dates are left out."""
    dated = movies.select("movie_id", "name", F.try_to_date(F.col("issue"), "yyyy-MM-dd").alias("issue"))
    dated = dated.where(F.col("issue").isNotNull())
    return top_n(dated, [F.desc("issue"), F.asc("movie_id")], n).select("rank", "movie_id", "name", "issue")


def genre_list(genres: Column) -> Column:
    parts = F.transform(F.split(F.coalesce(genres, F.lit("")), r"\|", -1), lambda g: strip_ws(g))
    return F.filter(parts, lambda g: g != "")


def movie_genres(movies: DataFrame) -> DataFrame:
    """movie_id, genre: one row per distinct genre of each movie."""
    return movies.select("movie_id", F.explode(F.array_distinct(genre_list(F.col("genres")))).alias("genre"))


def movie_average_scores(rating_events: DataFrame) -> DataFrame:
    movies = rating_events.where(F.col("domain") == "movie")
    return movies.groupBy(F.col("item_id").alias("movie_id")).agg(F.avg("score").alias("avg_score"))


def top_items_by_category(movies: DataFrame, averages: DataFrame, n: int = 10) -> DataFrame:
    """Per genre, the n best movies by mean score (ties by id); unrated movies are left out."""
    rows = movie_genres(movies).join(averages, "movie_id")
    w = Window.partitionBy("genre").orderBy(F.desc("avg_score"), F.asc("movie_id"))
    return rows.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n).select(
        "genre", "rank", "movie_id", "avg_score"
    )


def append_item_tags(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Each movie's tags joined by | in arrival order (time, user, tag); '' when none."""
    per_movie = tags.groupBy("movie_id").agg(
        F.sort_array(F.collect_list(F.struct("tagged_at", "user_id", "tag"))).alias("_t")
    ).select("movie_id", F.array_join(F.transform("_t", lambda t: t["tag"]), "|").alias("tags"))
    return movies.select("movie_id").join(per_movie, "movie_id", "left").select(
        "movie_id", F.coalesce(F.col("tags"), F.lit("")).alias("tags")
    )


BM25_K1 = 1.2
BM25_B = 0.75
SEARCH_FIELDS = ["name", "description"]


def field_postings(movies: DataFrame, fields: list[str]) -> tuple[DataFrame, DataFrame]:
    """(postings, lengths): movie_id, field, term, dl, tf per term, and each field's token list and length."""
    exploded = movies.select("movie_id", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), word_runs(F.coalesce(F.col(f), F.lit("")), lower=True).alias("tokens"))
        for f in fields
    ])).alias("fv"))
    with_len = exploded.select("movie_id", F.col("fv.field").alias("field"), F.col("fv.tokens").alias("tokens"),
                               F.size("fv.tokens").alias("dl"))
    terms = with_len.select("movie_id", "field", "dl", F.explode("tokens").alias("term"))
    return terms.groupBy("movie_id", "field", "term", "dl").agg(F.count(F.lit(1)).alias("tf")), with_len


#: Folders that the stored index deals its terms over.
TERM_BUCKETS = 64


def _term_bucket(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(TERM_BUCKETS)).cast("int")


def write_term_index(movies: DataFrame, path: str) -> None:
    """Store where each term stands: ``terms`` by bucket and term, and ``fields`` with the movies and the mean length of each field."""
    postings, lengths = field_postings(movies, SEARCH_FIELDS)
    (postings.withColumn("bucket", _term_bucket(F.col("term"))).repartition("bucket").sortWithinPartitions("bucket", "term")
        .write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/terms"))
    lengths.groupBy("field").agg(F.count("*").alias("movies"), F.avg("dl").alias("avgdl")).write.mode("overwrite").parquet(f"{path}/fields")


def search_term_index(spark: SparkSession, path: str, queries: list[str], n: int = 100) -> DataFrame:
    """BM25 per field (k1 1.2, b 0.75), best field wins; rows with score 0 are absent.

    Only the buckets and row groups that hold a term of the queries are read.
    """
    qs = spark.createDataFrame([(q,) for q in queries], "query string").select(
        "query", F.explode(F.array_distinct(word_runs(F.col("query"), lower=True))).alias("term"))
    asked = qs.select("term", _term_bucket(F.col("term")).alias("bucket")).distinct().collect()
    postings = spark.read.schema("movie_id long, field string, term string, dl int, tf long, bucket int").parquet(f"{path}/terms").where(
        F.col("bucket").isin([r["bucket"] for r in asked]) & F.col("term").isin([r["term"] for r in asked]))
    df = postings.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"))
    hits = qs.join(postings, "term").join(df, ["field", "term"]).join(spark.read.parquet(f"{path}/fields"), "field")
    idf = F.log(1 + (F.col("movies") - F.col("df") + 0.5) / (F.col("df") + 0.5))
    norm = F.col("tf") + BM25_K1 * (1 - BM25_B + BM25_B * F.col("dl") / F.col("avgdl"))
    part = idf * F.col("tf") * (BM25_K1 + 1) / norm
    per_field = hits.groupBy("query", "movie_id", "field").agg(F.sum(part).alias("s"))
    best = per_field.groupBy("query", "movie_id").agg(F.max("s").alias("score")).where(F.col("score") > 0)
    w = Window.partitionBy("query").orderBy(F.desc("score"), F.asc("movie_id"))
    return best.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n).select(
        "query", "rank", "movie_id", "score"
    )


MLT_FIELDS = ["name", "description", "genres", "actors", "directors", "language"]


def movie_text_weights(movies: DataFrame) -> DataFrame:
    """movie_id, term, weight = count * ln((N + 1) / (df + 1)) over all text fields."""
    n_movies = movies.count()
    text = F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in MLT_FIELDS])
    terms = movies.select("movie_id", F.explode(word_runs(text, lower=True)).alias("term"))
    tf = terms.groupBy("movie_id", "term").agg(F.count(F.lit(1)).alias("tf"))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return tf.join(df, "term").select(
        "movie_id", "term", (F.col("tf") * F.log((F.lit(n_movies) + 1) / (F.col("df") + 1))).alias("weight")
    )


def most_tagged_movies(tags: DataFrame, k: int = 5) -> DataFrame:
    counts = tags.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("movie_id")).limit(k).select("movie_id")


def more_like_this(movies: DataFrame, seeds: DataFrame, n: int = 10) -> DataFrame:
    """For each seed, the n other movies with the highest TF-IDF cosine (cosine 0 excluded)."""
    weights = movie_text_weights(movies)
    sims = sparse_cosine_pairs(weights, "movie_id", None, left_ids=seeds).where(F.col("sim") > 0)
    w = Window.partitionBy("left").orderBy(F.desc("sim"), F.asc("right"))
    return sims.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n).select(
        F.col("left").alias("seed_id"), "rank", F.col("right").alias("movie_id"), "sim"
    )


def allowed_edits(query: str) -> int:
    """0 edits for queries up to 2 characters, 1 up to 5, otherwise 2."""
    return 0 if len(query) <= 2 else 1 if len(query) <= 5 else 2


def fuzzy_category_search(movies: DataFrame, queries: list[str], n: int = 100) -> DataFrame:
    """Movies whose genre is within the allowed edit distance of a query, best distance first.

    The query list is a parameter, so each (movie, genre) row is expanded to one
    row per query with ``inline``; no join is needed.
    """
    genres = movie_genres(movies).withColumn("_g", F.lower("genre"))
    per_query = F.array(*[
        F.struct(F.lit(q).alias("query"), F.levenshtein(F.col("_g"), F.lit(q.lower())).alias("distance"),
                 F.lit(allowed_edits(q)).alias("allowed"))
        for q in queries
    ])
    matches = genres.select("movie_id", F.inline(per_query)).where(F.col("distance") <= F.col("allowed"))
    best = matches.groupBy("query", "movie_id").agg(F.min("distance").cast("int").alias("distance"))
    w = Window.partitionBy("query").orderBy(F.asc("distance"), F.asc("movie_id"))
    return best.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n).select(
        "query", "rank", "movie_id", "distance"
    )


def cold_start_fallback(users: DataFrame, lists: DataFrame, preferences: DataFrame, category_top: DataFrame,
                        n: int = 10, seed: int = 0) -> DataFrame:
    """Users without a list get the top movies of one preferred genre.

    The genre is picked deterministically at position pmod(user_id + seed, size)
    of the user's preference list, and cut at its first space.
    """
    cold = users.select("user_id").distinct().join(lists.select("user_id").distinct(), "user_id", "left_anti")
    prefs = preferences.where(F.size("categories") > 0).select(
        "user_id",
        F.element_at("categories", (F.pmod(F.col("user_id") + seed, F.size("categories")) + 1).cast("int")).alias("_g"),
    ).select("user_id", F.substring_index(F.col("_g"), " ", 1).alias("genre"))
    picked = cold.join(prefs, "user_id")
    top = category_top.where(F.col("rank") <= n)
    return picked.join(top, "genre").select("user_id", "genre", "rank", "movie_id", "avg_score")


def merge_user_preferences(prefs: DataFrame, updates: DataFrame) -> DataFrame:
    """Append comma-separated genres to each user's list (repeats kept) and clear the first-login flag."""
    upd = updates.select("user_id", F.filter(F.transform(F.split("genres", ",", -1), lambda g: strip_ws(g)),
                                             lambda g: g != "").alias("_new"))
    merged = prefs.join(upd, "user_id", "left")
    return merged.select(
        "user_id",
        F.when(F.col("_new").isNull(), F.col("categories")).otherwise(F.concat("categories", "_new")).alias("categories"),
        F.when(F.col("_new").isNull(), F.col("is_first")).otherwise(F.lit(False)).alias("is_first"),
    )

