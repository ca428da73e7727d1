"""Search-log jobs: parsing, keyword counts, clicks and hourly load."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from trailmetrics.functions.text import strip_ws, word_runs
from trailmetrics.operators.batch import top_n
from trailmetrics.sources.tables import spread

SEARCH_FIELDS = ["query_time", "user_id", "query", "result_rank", "click_rank", "url"]


def load_search_log(lines: DataFrame, observation: Observation | None = None, value_col: str = "value") -> DataFrame:
    """Typed searches from lines of exactly six white-space separated fields with integer ranks.

    Enclosing [ and ] around the query are removed.
    """
    stripped = strip_ws(F.col(value_col))
    fields = F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, r"(?U)\s+", -1))
    staged = spread(lines).withColumn("_f", fields)

    def field(i):
        return F.try_element_at(F.col("_f"), F.lit(i))

    def int_field(i):
        return F.when(field(i).rlike(r"^[+-]?\d+\z"), field(i).try_cast("int"))

    staged = staged.select(
        "_f", field(1).alias("query_time"), field(2).alias("user_id"),
        F.regexp_replace(field(3), r"^\[(.*)\]$", "$1").alias("query"),
        int_field(4).alias("result_rank"), int_field(5).alias("click_rank"), field(6).alias("url"),
    )
    ok = (F.size("_f") == 6) & F.col("result_rank").isNotNull() & F.col("click_rank").isNotNull()
    staged = staged.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    if observation is not None:
        staged = staged.observe(observation, F.count_if("_ok").alias("kept"), F.count_if(~F.col("_ok")).alias("dropped"))
    return staged.where("_ok").select(*SEARCH_FIELDS)


def query_terms(searches: DataFrame) -> DataFrame:
    """One row per term occurrence of the non-blank queries (runs of letters or digits)."""
    rows = searches.where(F.length(strip_ws(F.col("query"))) > 0)
    return rows.select(F.explode(word_runs(F.col("query"))).alias("term"))


def keyword_counts(searches: DataFrame) -> DataFrame:
    return query_terms(searches).groupBy("term").agg(F.count(F.lit(1)).alias("occurrences"))


def top_keywords(counts: DataFrame, n: int = 10) -> DataFrame:
    return top_n(counts, [F.desc("occurrences"), F.asc("term")], n).select("rank", "term", "occurrences")


def clicks_per_user_query(searches: DataFrame) -> DataFrame:
    return searches.groupBy("user_id", "query").agg(F.count(F.lit(1)).alias("clicks"))


def click_count_summary(clicks: DataFrame) -> DataFrame:
    return clicks.agg(
        F.max("clicks").alias("max_clicks"), F.min("clicks").alias("min_clicks"), F.avg("clicks").alias("avg_clicks")
    )


def searches_per_hour(searches: DataFrame) -> DataFrame:
    """Searches per hour (first two characters of the time), ranked busiest first."""
    per_hour = searches.groupBy(F.substring("query_time", 1, 2).alias("hour")).agg(F.count(F.lit(1)).alias("searches"))
    # At most one row per distinct hour text, so a global ranking window is small.
    w = Window.orderBy(F.desc("searches"), F.asc("hour"))
    return per_hour.withColumn("rank", F.row_number().over(w).cast("int"))


def _misra_gries(counts: pd.DataFrame, k: int) -> pd.DataFrame:
    """Keep the k largest counters, each reduced by the (k+1)-th largest count."""
    if len(counts) <= k:
        return counts
    ordered = counts.sort_values("count", ascending=False, kind="mergesort")
    cut = ordered["count"].iloc[k]
    kept = ordered.iloc[:k].copy()
    kept["count"] = kept["count"] - cut
    return kept[kept["count"] > 0]


def heavy_hitter_summaries(terms: DataFrame, k: int) -> DataFrame:
    """Per partition, a Misra-Gries summary of at most k term counters (bounded memory per task)."""
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.DataFrame({"term": pd.Series([], dtype=object), "count": pd.Series([], dtype="int64")})
        for batch in batches:
            counts = batch["term"].value_counts().rename_axis("term").reset_index(name="count")
            merged = pd.concat([summary, counts]).groupby("term", as_index=False)["count"].sum()
            summary = _misra_gries(merged, k)
        yield summary

    return terms.mapInPandas(summarize, "term string, count long")


def approx_top_keywords(searches: DataFrame, n: int = 100, k: int = 2000) -> DataFrame:
    """Frequent terms with estimates at most total/(k+1) below the true count.

    Each task keeps a summary of at most ``k`` counters; summaries are summed per
    term and reduced once more, so memory is bounded by ``k`` per task and the
    merged table has at most k rows per task; the searches are read once.  With k = 2000 every estimate is
    within 0.05% of all term occurrences, and any term above that share survives.
    """
    merged = heavy_hitter_summaries(query_terms(searches), k).groupBy("term").agg(F.sum("count").alias("count"))
    kept = merged.orderBy(F.desc("count"), F.asc("term")).limit(k + 1)
    everything = Window.partitionBy()
    cut = F.when(F.count("*").over(everything) > k, F.min("count").over(everything)).otherwise(0)
    reduced = kept.select("term", (F.col("count") - cut).alias("est_occurrences")).where(F.col("est_occurrences") > 0)
    return top_n(reduced, [F.desc("est_occurrences"), F.asc("term")], n).select("term", "est_occurrences")
