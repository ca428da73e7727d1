"""Tracking-log ETL: validation, per-line enrichment, deduplication and the event store.

Flow: raw lines -> parse_lines (sources.tracking) -> accepted lines ->
deduplicate on (server ms, visitor, member, event) -> user-agent and IP
enrichment -> event store partitioned by day.  Rejected lines keep their reason
and go to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from trailmetrics.functions.text import blank_to_null
from trailmetrics.functions.timeparts import utc_day_from_ms
from trailmetrics.functions.useragent import user_agent_columns
from trailmetrics.operators.event_parts import PART_COLUMNS, add_events
from trailmetrics.operators.geo import attach_location, normalize_regions
from trailmetrics.schemas import EVENT_STORE_COLUMNS
from trailmetrics.sources.tables import spread
from trailmetrics.sources.tracking import REASON_ACCEPTED, line_reasons, param, parse_lines, surely_accepted, with_storage_reason

DEDUPE_KEY = ["server_ms", "visitor_id", "member_id", "event"]

# Store column -> beacon parameter it is decoded from.
PARAM_COLUMNS = {
    "platform": "pl",
    "visitor_id": "u_ud",
    "session_id": "u_sd",
    "member_id": "u_mid",
    "url": "p_url",
    "referrer": "p_ref",
    "title": "tt",
}


def parsed_lines(tracking_log: DataFrame) -> DataFrame:
    """log_date, line, ip, server_ms, host, params and reason for every raw line."""
    return parse_lines(spread(tracking_log.select("log_date", "line")))


def parse_tracking_log(tracking_log: DataFrame) -> DataFrame:
    """Well-formed lines as log_date, ip, server_ms, host, params; others are absent."""
    parsed = parsed_lines(tracking_log)
    return parsed.where(F.col("well_formed")).select("log_date", "ip", "server_ms", "host", "params")


def validation_counts(parsed: DataFrame) -> DataFrame:
    """reason, lines: how many raw lines got each reason."""
    return parsed.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))


def accepted_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason") == REASON_ACCEPTED)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason") != REASON_ACCEPTED).select("log_date", "line", "reason")


def parsed_columns() -> list[str]:
    return ["log_date", "line", "ip", "server_ms", "host", "params", "reason", "well_formed"]


def with_event_fields(accepted: DataFrame) -> DataFrame:
    """Add event and the typed beacon fields (NULL when absent or blank)."""
    cols = {"event": param("en")}
    for column, key in PARAM_COLUMNS.items():
        cols[column] = blank_to_null(param(key))
    cols["user_agent"] = blank_to_null(param("b_iev"))
    return accepted.withColumns(cols)


def enrich_user_agent(accepted: DataFrame) -> DataFrame:
    """Accepted lines with their visitor and agent as sent, plus browser, browser_version, os, os_version.

    The four derived columns depend on the agent text only; an absent or blank
    agent gives NULL in all four.
    """
    lines = accepted.withColumns({
        "visitor_id": param("u_ud"), "user_agent": param("b_iev"), "_agent": blank_to_null(param("b_iev")),
    })
    return lines.withColumns(user_agent_columns(F.col("_agent"))).drop("_agent")


def geolocate(accepted: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Accepted lines with ip_number, country, province and city."""
    return attach_location(accepted, normalize_regions(ip_ranges), "ip", keep_number=True)


def dedupe_events(accepted: DataFrame) -> DataFrame:
    """One row per (server_ms, visitor, member, event) with the number of copies.

    The key uses the decoded values as sent (an absent parameter is NULL).
    Replays of a beacon share the key; ``params`` is that of one copy (the one
    whose raw line hashes lowest, so reruns pick the same one).
    """
    lines = accepted.select(
        "server_ms", "params", F.xxhash64("line").alias("line_hash"),
        param("u_ud").alias("visitor_id"), param("u_mid").alias("member_id"), param("en").alias("event"),
    )
    return lines.groupBy(*DEDUPE_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by("params", "line_hash").alias("params"),
    )


def build_event_rows(accepted: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Deduplicated, enriched events in the event-store layout, with ``arrived``, the first log folder that held them.

    Copies of one key collapse to one row; where copies differ in another column,
    a non-null value is kept (the greatest, so the choice is repeatable).  The
    aggregation runs map-side first, so a visitor with a large share of all lines
    is reduced before the shuffle.  Enrichment happens after deduplication, on
    fewer rows.
    """
    keep = ["ip", "session_id", "platform", "url", "referrer", "title", "user_agent"]
    # The raw line is as wide as all the rest, so only its hash is sorted along.
    lines = with_event_fields(accepted).select(*DEDUPE_KEY, *keep, "params", "log_date", F.xxhash64("line").alias("line_hash"))
    events = lines.groupBy(*DEDUPE_KEY).agg(
        *[F.max(c).alias(c) for c in keep],
        F.min_by("params", "line_hash").alias("params"), F.min("log_date").alias("arrived"),
    )
    events = events.withColumns({
        "day": utc_day_from_ms(F.col("server_ms")),
        "ts": F.timestamp_millis(F.col("server_ms")),
        **user_agent_columns(F.col("user_agent")),
    })
    events = attach_location(events, normalize_regions(ip_ranges), "ip")
    return events.select(*PART_COLUMNS)


def write_event_store(events: DataFrame, path: str) -> None:
    """Write events partitioned by day; a rerun replaces only the days it holds.

    Adaptive execution splits busy days over several writers and joins quiet ones. Ranges
    of time would need a sample of the rows first, for which all events are built twice.
    """
    (events.select(*EVENT_STORE_COLUMNS).hint("rebalance", "day").sortWithinPartitions("day", "ts")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path))


def run_tracking_etl(tracking_log: DataFrame, ip_ranges: DataFrame, store_path: str, quarantine_path: str,
                     whole_log: bool = False) -> dict:
    """Parse, validate, deduplicate, enrich and store one batch of raw lines.

    The events are added as parts (see ``event_parts``), so late lines join their own
    day without rewriting it.  With ``whole_log`` the batch is all there is: the store
    is a plain table by day, and the batch's days replace the stored ones.  Returns the
    input, accepted and rejected line counts, gathered while the store is
    written.  Rejected lines are quarantined by day folder and reason in a second
    pass over the raw input that decodes only the event code: cheaper than
    staging the decoded parameter maps, and the raw files are a short lineage to
    recompute from.
    """
    parsed = with_storage_reason(parsed_lines(tracking_log))
    observation = Observation("tracking_etl")
    parsed = parsed.observe(
        observation,
        F.count(F.lit(1)).alias("input"),
        F.count_if(F.col("reason") == REASON_ACCEPTED).alias("accepted"),
        F.count_if(F.col("reason") != REASON_ACCEPTED).alias("rejected"),
    )
    events = build_event_rows(accepted_lines(parsed), ip_ranges)
    (write_event_store if whole_log else add_events)(events, store_path)
    counts = dict(observation.get)
    doubtful = spread(tracking_log.select("log_date", "line")).where(~surely_accepted(F.col("line")))
    rejected = rejected_lines(with_storage_reason(line_reasons(doubtful)))
    (rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("log_date", "reason").parquet(quarantine_path))
    return counts


def order_amount() -> Column:
    """The order amount of a beacon as a decimal number; NULL when blank or not a number (``12,50`` is not one)."""
    text = F.trim(blank_to_null(param("cua")))
    return F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)\z"), text.try_cast("decimal(18,2)"))


def event_attributes(accepted: DataFrame) -> DataFrame:
    """Order fields, custom-event fields and ``kv_`` properties of order and custom events.

    ``duration_ms`` is read as an integer; blank values are NULL.
    """
    def text(key):
        return blank_to_null(param(key))

    duration_text = F.trim(text("du"))
    return accepted.select(
        "log_date", "server_ms", param("en").alias("event"), text("u_ud").alias("visitor_id"),
        text("oid").alias("order_id"), text("on").alias("order_name"),
        order_amount().alias("amount"),
        text("cut").alias("currency"), text("pt").alias("payment"),
        text("ca").alias("category"), text("ac").alias("action"),
        F.when(duration_text.rlike(r"^[+-]?\d+\z"), duration_text.try_cast("bigint")).alias("duration_ms"),
        F.map_filter(F.col("params"), lambda k, v: k.startswith("kv_")).alias("props"),
    )
