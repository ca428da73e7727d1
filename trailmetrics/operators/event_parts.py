"""An event store that grows by parts: adding events never rewrites a stored day, and small files are merged later.

``parts/part=<id>/day=<date>`` holds the events of one addition, each event once. A part counts once its marker lies in
``_COMMITTED``, which is written last. Late events and replays so lie beside the stored rows of their day; reading
merges the rows of an event in days that have several parts. Compaction writes such days as a new part, whose
description names the parts that it replaces there. Replaced files stay, so running readers keep theirs.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailmetrics.schemas import EVENT_STORE, EVENT_STORE_COLUMNS
from trailmetrics.sources.sinks import committed, list_folder, read_text, write_marker

#: Stored columns: those of an event and ``arrived``, the day of the first log folder that held it.
PART_COLUMNS = [*EVENT_STORE_COLUMNS, "arrived"]
_PART_SCHEMA = T.StructType([*(f for f in EVENT_STORE if f.name != "day"), T.StructField("arrived", T.DateType()),
                             T.StructField("part", T.StringType()), T.StructField("day", T.DateType())])


def merge_event_rows(events: DataFrame) -> DataFrame:
    """One row per event key, with the values that any of its copies has, whatever their order.

    Place and browser fields are taken together from one copy, so they fit each other.
    """
    place = ["ip", "country", "province", "city"]
    agent = ["browser", "browser_version", "os", "os_version"]
    single = ["day", "platform", "session_id", "url", "referrer", "title"]
    merged = events.groupBy("ts", "visitor_id", "member_id", "event").agg(
        *[F.max(c).alias(c) for c in single], F.min("arrived").alias("arrived"), F.max(F.struct(*place)).alias("place"),
        F.max(F.struct(*agent)).alias("agent"), F.max_by("params", F.to_json("params")).alias("params"),
    )
    return merged.select("*", "place.*", "agent.*").select(*PART_COLUMNS)


def _write_part(events: DataFrame, root: str, replaces: list[str]) -> list[dt.date]:
    """Write a part by day and publish it, unless it is empty; returns its days."""
    spark = events.sparkSession
    part = uuid.uuid4().hex
    folder = f"{root}/parts/part={part}"
    # Adaptive execution splits busy days over several writers and joins quiet ones, without reading the events twice.
    events.select(*PART_COLUMNS).hint("rebalance", "day").sortWithinPartitions("day", "ts").write.partitionBy("day").parquet(folder)
    days = [name.removeprefix("day=") for name in list_folder(spark, folder) if name.startswith("day=")]
    if days:
        write_marker(spark, f"{folder}/_PART", json.dumps({"days": days, "replaces": replaces}))
        write_marker(spark, f"{root}/_COMMITTED/{part}")
    return sorted(map(dt.date.fromisoformat, days))


def add_events(events: DataFrame, root: str) -> list[dt.date]:
    """Add events, each at most once in ``events`` and with all ``PART_COLUMNS``, as a part of their own; returns its days."""
    return _write_part(events, root, [])


def live_parts(spark: SparkSession, root: str) -> dict[dt.date, list[str]]:
    """The parts that hold each day's events now."""
    parts = {part: json.loads(read_text(spark, f"{root}/parts/part={part}/_PART")) for part in committed(spark, root)}
    replaced = {(old, day) for part in parts.values() for old in part["replaces"] for day in part["days"]}
    held = defaultdict(list)
    for name, part in sorted(parts.items()):
        for day in part["days"]:
            if (name, day) not in replaced:
                held[dt.date.fromisoformat(day)].append(name)
    return dict(held)


def _read(spark: SparkSession, root: str, held: dict[dt.date, list[str]]) -> DataFrame:
    """The events of some days, each once; only days with several parts are merged."""
    rows = spark.createDataFrame([], _PART_SCHEMA).select(*PART_COLUMNS)
    for several in (False, True):
        folders = [f"{root}/parts/part={part}/day={day}" for day, parts in held.items() if (len(parts) > 1) == several for part in parts]
        if folders:
            found = spark.read.schema(_PART_SCHEMA).option("basePath", f"{root}/parts").parquet(*folders).select(*PART_COLUMNS)
            rows = rows.unionByName(merge_event_rows(found) if several else found)
    return rows


def read_events(spark: SparkSession, root: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """The events of the days from ``start`` to before ``end`` (all by default) with ``PART_COLUMNS``, each event once."""
    held = {day: parts for day, parts in live_parts(spark, root).items() if (start is None or day >= start) and (end is None or day < end)}
    return _read(spark, root, held)


def read_days(spark: SparkSession, root: str, days: list[dt.date]) -> DataFrame:
    """``read_events`` for a list of days."""
    return _read(spark, root, {day: parts for day, parts in live_parts(spark, root).items() if day in days})


def compact(spark: SparkSession, root: str, min_parts: int = 2) -> list[dt.date]:
    """Merge the files of the days that have at least ``min_parts`` parts; returns these days.

    Parts added meanwhile stay beside the merged ones. If two runs overlap, both results count and reading merges them.
    """
    held = {day: parts for day, parts in live_parts(spark, root).items() if len(parts) >= min_parts}
    if held:
        _write_part(_read(spark, root, held), root, sorted({part for parts in held.values() for part in parts}))
    return sorted(held)


def is_late(day: Column, arrived: Column) -> Column:
    """Whether an event came only with log folders after its own day."""
    return arrived > day


def late_event_report(events: DataFrame) -> DataFrame:
    """Events per day, and how many of them came late: ``day, events, late_events``."""
    return events.groupBy("day").agg(F.count("*").alias("events"), F.count_if(is_late(F.col("day"), F.col("arrived"))).alias("late_events"))
