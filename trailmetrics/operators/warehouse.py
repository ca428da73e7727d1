"""Report-warehouse jobs: member registry, surrogate keys, wide KPI upserts and day scans.

Parquet has no MERGE, and a path must not be overwritten while it is read, so
each job returns the new version of its table; writers put it in a fresh
versioned folder and publish it last.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmetrics.operators.web_kpis import ALL, MEMBER_ID_PATTERN, UNKNOWN, with_browser_keys


def register_members(store: DataFrame, registry: DataFrame, day) -> DataFrame:
    """Registry after adding the well-formed members first seen on ``day``.

    Rows created on ``day`` are removed first, so running the job again for the
    same day gives the same registry.
    """
    day_lit = F.lit(day).cast("date")
    kept = registry.where(F.col("created").isNull() | (F.col("created") != day_lit))
    seen = store.where((F.col("day") == day_lit) & F.col("member_id").rlike(MEMBER_ID_PATTERN)).select("member_id").distinct()
    new = seen.join(kept.select("member_id"), "member_id", "left_anti").select(
        "member_id", day_lit.alias("last_visit_date"), day_lit.alias("created")
    )
    return kept.select("member_id", "last_visit_date", "created").unionByName(new)


def dimension_members(store: DataFrame) -> DataFrame:
    """dimension, natural_key for platform, browser and location members found in the events."""
    platform = store.where(F.col("platform").isNotNull()).select(F.col("platform").alias("k")).distinct()
    platform = platform.unionByName(store.sparkSession.range(1).select(F.lit(ALL).alias("k")))
    browser = with_browser_keys(store).select("browser", "browser_version").distinct()
    browser = browser.select(F.explode(F.array(
        F.concat_ws("/", "browser", "browser_version"), F.concat_ws("/", "browser", F.lit(ALL))
    )).alias("k"))
    loc = store.select(
        *[F.coalesce(F.col(c), F.lit(UNKNOWN)).alias(c) for c in ("country", "province", "city")]
    ).distinct()
    loc = loc.select(F.explode(F.array(
        F.concat_ws("/", "country", F.lit(ALL), F.lit(ALL)),
        F.concat_ws("/", "country", "province", F.lit(ALL)),
        F.concat_ws("/", "country", "province", "city"),
    )).alias("k"))
    return reduce(DataFrame.unionByName, [
        platform.select(F.lit("platform").alias("dimension"), F.col("k").alias("natural_key")),
        browser.select(F.lit("browser").alias("dimension"), F.col("k").alias("natural_key")),
        loc.select(F.lit("location").alias("dimension"), F.col("k").alias("natural_key")),
    ]).distinct()


def assign_dimension_keys(members: DataFrame, existing: DataFrame) -> DataFrame:
    """Get-or-create surrogate ids: existing ids never change; new members get ids above the max.

    Dimension tables are small (platforms, browsers, places), so numbering new
    members with a per-dimension window is cheap.
    """
    existing = existing.select("dimension", "natural_key", F.col("id").cast("bigint"))
    new = members.join(existing.select("dimension", "natural_key"), ["dimension", "natural_key"], "left_anti")
    top = existing.groupBy("dimension").agg(F.max("id").alias("_top"))
    w = Window.partitionBy("dimension").orderBy("natural_key")
    numbered = new.join(top, "dimension", "left").select(
        "dimension", "natural_key", (F.coalesce(F.col("_top"), F.lit(0)) + F.row_number().over(w)).cast("bigint").alias("id")
    )
    return existing.unionByName(numbered)


STATS_KEYS = ["day", "platform"]
STATS_METRICS = [
    "new_users", "active_users", "active_members", "new_members", "sessions", "session_length_s",
    "total_users", "total_members",
]


BROWSER_STATS_KEYS = ["day", "platform", "browser", "browser_version"]
BROWSER_STATS_METRICS = [
    "new_users", "active_users", "active_members", "new_members", "sessions", "session_length_s", "page_views",
    "total_users", "total_members",
]


def empty_stats(spark, keys: list[str] = STATS_KEYS, metrics: list[str] = STATS_METRICS) -> DataFrame:
    columns = [f"{k} {'date' if k == 'day' else 'string'}" for k in keys] + [f"{m} bigint" for m in metrics]
    return spark.createDataFrame([], ", ".join([*columns, "created date"]))


def upsert_stats(target: DataFrame, update: DataFrame, run_date: dt.date | None = None) -> DataFrame:
    """Apply one job's update to the stats table by platform."""
    return apply_updates(target, [update], run_date)


def apply_updates(target: DataFrame, updates: list[DataFrame], run_date: dt.date | None = None,
                  keys: list[str] = STATS_KEYS, metrics: list[str] = STATS_METRICS) -> DataFrame:
    """Insert missing keys; on a match set only the metrics that an update supplies.

    Other metrics and ``created`` keep their values, so several jobs can fill one
    wide row in any order, and applying an update twice changes nothing.  All
    updates are applied in one aggregation; if two supply a metric, the later wins.
    """
    def versioned(table: DataFrame, number: int) -> DataFrame:
        return table.select(*keys, *[
            F.struct(F.lit(number).alias("version"), F.col(m).cast("bigint").alias("value")).alias(m)
            for m in metrics if m in table.columns
        ], *[c for c in ("created",) if c in table.columns])

    tables = [versioned(table, number) for number, table in enumerate([target, *updates])]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    merged = rows.groupBy(*keys).agg(*[F.max(m).alias(m) for m in metrics], F.min("created").alias("created"))
    created = F.coalesce(F.col("created"), F.lit(run_date or dt.date.today()).cast("date")).alias("created")
    return merged.select(*keys, *[F.col(m)["value"].alias(m) for m in metrics], created)


STORE_SCAN_COLUMNS = ["day", "ts", "event", "platform", "visitor_id", "session_id", "url"]


def scan_days(store: DataFrame, start, end, columns=None) -> DataFrame:
    """Events with start <= day < end and the chosen columns; only those day folders are read."""
    columns = columns or STORE_SCAN_COLUMNS
    return store.where((F.col("day") >= F.lit(start).cast("date")) & (F.col("day") < F.lit(end).cast("date"))).select(*columns)
