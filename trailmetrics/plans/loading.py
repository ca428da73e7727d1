"""Load every raw feed of a folder and report how many lines were kept and dropped."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmetrics.plans import batch, calls, catalog, search
from trailmetrics.sources.sinks import published_path, read_snapshot

#: Loaded tables and their jobs.
LOADS = {"products": catalog.load_products, "ratings": catalog.load_ratings, "calls": calls.load_calls, "searches": search.load_search_log,
         "traffic": batch.load_traffic, "log_lines": batch.clean_log_lines}


def loading_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``loaded, outcome, lines``: the lines kept and dropped in each feed (for calls also those read), after loading all of them."""
    reports = []
    for name, load in LOADS.items():
        load(spark, tables_dir)
        reports.append(read_snapshot(spark, published_path(spark, f"{name}_report", tables_dir)).select(F.lit(name).alias("loaded"), "outcome", "lines"))
    return reduce(DataFrame.unionByName, reports)
