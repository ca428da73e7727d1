"""Build (once per input version) and open the day-partitioned event store."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmetrics import schemas
from trailmetrics.operators import web_kpis
from trailmetrics.operators.event_parts import compact, late_event_report, read_events
from trailmetrics.operators.tracking import run_tracking_etl
from trailmetrics.session import fresh_work_path, inputs_fingerprint, path_exists, work_path
from trailmetrics.sources.sinks import publish_daily, write_marker
from trailmetrics.sources.tables import read_table, table_path


def store_root(spark: SparkSession, tables_dir: str) -> str:
    fingerprint = inputs_fingerprint([table_path(tables_dir, "tracking_log"), table_path(tables_dir, "ip_ranges")])
    return work_path(spark, "event_store", fingerprint)


def ensure_event_store(spark: SparkSession, tables_dir: str, rebuild: bool = False) -> str:
    """Path of the event store built from this folder's tracking log, building it if needed.

    The store is keyed by the input files' fingerprint, so KPI jobs reuse one ETL
    run of the same input instead of re-parsing the raw lines each time.
    """
    root = store_root(spark, tables_dir)
    events = f"{root}/events"
    marker = f"{root}/_READY"
    if rebuild or not path_exists(spark, marker):
        counts = run_tracking_etl(
            read_table(spark, tables_dir, "tracking_log"), read_table(spark, tables_dir, "ip_ranges"),
            events, f"{root}/quarantine", whole_log=True,
        )
        spark.createDataFrame([(int(counts["input"]), int(counts["accepted"]), int(counts["rejected"]))],
                              "input long, accepted long, rejected long").coalesce(1).write.mode("overwrite").parquet(f"{root}/report")
        # Dynamic partition overwrite leaves no _SUCCESS file; mark completion explicitly, last.
        write_marker(spark, marker, "ready")
    return events


def add_log_folders(spark: SparkSession, tables_dir: str, root: str, folders: list[dt.date], at_once: int = 8) -> None:
    """Add the beacons of some day folders to the part-based store under ``root``, each folder as an addition of its own.

    Additions don't touch each other's files, so ``at_once`` of them run side by side.
    """
    log, ip_ranges = read_table(spark, tables_dir, "tracking_log"), read_table(spark, tables_dir, "ip_ranges")

    def add(folder: dt.date) -> None:
        run_tracking_etl(log.where(F.col("log_date") == F.lit(folder)), ip_ranges, f"{root}/events", f"{root}/quarantine")

    with ThreadPoolExecutor(at_once) as pool:
        list(pool.map(add, folders))


def event_store_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and late events per day of a store to which every day folder was added by itself, after merging its files."""
    root = fresh_work_path(spark, "event-parts")
    folders = [row["log_date"] for row in read_table(spark, tables_dir, "tracking_log").select("log_date").distinct().sort("log_date").collect()]
    add_log_folders(spark, tables_dir, root, folders)
    compact(spark, f"{root}/events")
    return late_event_report(read_events(spark, f"{root}/events"))


def period_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct visitors per week and month, from the visitor summaries that are kept for each day."""
    daily = publish_daily(web_kpis.visitor_summaries(event_store(spark, tables_dir)), "visitor_summaries", tables_dir)
    return web_kpis.period_active_users(daily)


def open_event_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.EVENT_STORE).parquet(path).select(*schemas.EVENT_STORE_COLUMNS)


def event_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return open_event_store(spark, ensure_event_store(spark, tables_dir))


def last_store_day(store: DataFrame):
    return store.select(F.max("day").alias("d")).first()["d"]
