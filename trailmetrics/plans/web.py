"""Web-analytics jobs over a folder of input tables (tracking log, IP ranges, rules, registry)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trailmetrics.functions.text import blank_to_null
from trailmetrics.operators import geo, tracking, warehouse, web_calendar, web_journeys, web_kpis
from trailmetrics.operators.event_parts import compact, live_parts, read_days, read_events
from trailmetrics.operators.referrers import classify_referrers as classify
from trailmetrics.plans.event_store import (ensure_event_store, event_store, last_store_day, open_event_store,
                                            store_root)
from trailmetrics.session import fresh_work_path
from trailmetrics.sources.sinks import current_snapshot, publish_daily, published_path, read_snapshot, write_daily, write_snapshot
from trailmetrics.sources.tables import read_table, spread
from trailmetrics.sources.tracking import (REASON_ACCEPTED, REASON_BAD_EVENT, REASON_BAD_TIME, REASON_MALFORMED,
                                           line_reasons, param)


def _raw(spark, tables_dir):
    return read_table(spark, tables_dir, "tracking_log")


def _accepted(spark, tables_dir):
    return tracking.accepted_lines(tracking.parsed_lines(_raw(spark, tables_dir)))


# ---- ETL and per-line jobs -------------------------------------------------

def tracking_log_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned, enriched, deduplicated event store (rebuilt from the raw lines)."""
    return open_event_store(spark, ensure_event_store(spark, tables_dir, rebuild=True))


def tracking_etl_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """input, accepted and rejected line counts of the ETL run that built the event store."""
    ensure_event_store(spark, tables_dir)
    return spark.read.parquet(f"{store_root(spark, tables_dir)}/report")


def parse_tracking_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracking.parse_tracking_log(_raw(spark, tables_dir))


def validate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts per reason; rejected lines are quarantined with their reason.

    Only the event code is decoded, and the counts are observed while the
    quarantine is written, so the raw lines are read once.
    """
    reasons = [REASON_MALFORMED, REASON_BAD_TIME, REASON_BAD_EVENT, REASON_ACCEPTED]
    observation = Observation("validation")
    parsed = line_reasons(spread(_raw(spark, tables_dir).select("log_date", "line"))).observe(
        observation, *[F.count_if(F.col("reason") == r).alias(r) for r in reasons]
    )
    tracking.rejected_lines(parsed).write.mode("overwrite").partitionBy("reason").parquet(
        fresh_work_path(spark, "quarantine")
    )
    counts = observation.get
    rows = [(r, int(counts[r])) for r in reasons if int(counts[r]) > 0]
    return spark.createDataFrame(rows, "reason string, lines bigint")


def dedupe_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracking.dedupe_events(_accepted(spark, tables_dir)).select(
        "server_ms", "visitor_id", "member_id", "event", "copies", "params"
    )


def enrich_user_agent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracking.enrich_user_agent(_accepted(spark, tables_dir)).select(
        "log_date", "server_ms", "visitor_id", "user_agent", "browser", "browser_version", "os", "os_version"
    )


def geolocate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = tracking.geolocate(_accepted(spark, tables_dir), read_table(spark, tables_dir, "ip_ranges"))
    return lines.select("log_date", "server_ms", "ip", "ip_number", "country", "province", "city")


def normalize_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.normalize_regions(read_table(spark, tables_dir, "ip_ranges"))


def ip_ranges_for_place(spark: SparkSession, tables_dir: str, place: str = "北京") -> DataFrame:
    return geo.ip_ranges_for_place(read_table(spark, tables_dir, "ip_ranges"), place)


def classify_referrers(spark: SparkSession, tables_dir: str) -> DataFrame:
    views = _accepted(spark, tables_dir).where(param("en") == "e_pv").select(
        "log_date", "server_ms", param("u_ud").alias("visitor_id"), blank_to_null(param("p_ref")).alias("referrer")
    ).where(F.col("referrer").isNotNull())
    # Hosts are gathered from the views first, so the lines would be decoded twice.
    path = fresh_work_path(spark, "referred-views")
    views.write.parquet(path)
    out = classify(spark.read.schema(views.schema).parquet(path), read_table(spark, tables_dir, "referrer_rules"))
    return out.select("log_date", "server_ms", "visitor_id", "referrer", "host", "source_id")


def event_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _accepted(spark, tables_dir).where(param("en").isin("e_crt", "e_cs", "e_cr", "e_e"))
    return tracking.event_attributes(lines)


# ---- KPIs over the event store --------------------------------------------

def new_users(spark, tables_dir):
    return publish_daily(web_kpis.new_users(event_store(spark, tables_dir)), "new_users", tables_dir)


def new_users_by_browser(spark, tables_dir):
    return web_kpis.new_users(event_store(spark, tables_dir), by_browser=True)


def active_users(spark, tables_dir):
    return publish_daily(web_kpis.active_users(event_store(spark, tables_dir)), "active_users", tables_dir)


def active_users_by_browser(spark, tables_dir):
    return web_kpis.active_users(event_store(spark, tables_dir), by_browser=True)


def active_members(spark, tables_dir):
    return publish_daily(web_kpis.active_members(event_store(spark, tables_dir)), "active_members", tables_dir)


def active_members_by_browser(spark, tables_dir):
    return web_kpis.active_members(event_store(spark, tables_dir), by_browser=True)


def _registry(spark, tables_dir):
    return read_table(spark, tables_dir, "member_registry")


def new_members(spark, tables_dir):
    out = web_kpis.new_members(event_store(spark, tables_dir), _registry(spark, tables_dir))
    return publish_daily(out, "new_members", tables_dir)


def new_members_by_browser(spark, tables_dir):
    return web_kpis.new_members(event_store(spark, tables_dir), _registry(spark, tables_dir), by_browser=True)


def hourly_active_users(spark, tables_dir):
    return web_kpis.hourly_active_users(event_store(spark, tables_dir))


def session_stats(spark, tables_dir):
    return web_kpis.session_stats(event_store(spark, tables_dir))


def sessions_by_browser(spark, tables_dir):
    return web_kpis.session_stats(event_store(spark, tables_dir), by_browser=True)


def hourly_sessions(spark, tables_dir):
    return web_kpis.hourly_sessions(event_store(spark, tables_dir))


def hourly_session_length(spark, tables_dir):
    return web_kpis.hourly_session_length(event_store(spark, tables_dir))


def view_depth_by_user(spark, tables_dir):
    return publish_daily(web_kpis.view_depth(event_store(spark, tables_dir), "visitor_id"), "view_depth_user", tables_dir)


def view_depth_by_session(spark, tables_dir):
    return publish_daily(web_kpis.view_depth(event_store(spark, tables_dir), "session_id"), "view_depth_session", tables_dir)


def page_views_by_browser(spark, tables_dir):
    return web_kpis.page_views_by_browser(event_store(spark, tables_dir))


def location_stats(spark, tables_dir):
    return web_kpis.location_stats(event_store(spark, tables_dir))


def inbound_stats(spark, tables_dir):
    return web_kpis.inbound_stats(event_store(spark, tables_dir), read_table(spark, tables_dir, "referrer_rules"))


def inbound_bounces(spark, tables_dir):
    return web_kpis.inbound_bounces(event_store(spark, tables_dir), read_table(spark, tables_dir, "referrer_rules"))


def sessionize_visits(spark, tables_dir, gap_s: int = 360):
    return web_calendar.sessionize(event_store(spark, tables_dir), gap_s)


def total_users(spark, tables_dir):
    store = event_store(spark, tables_dir)
    return web_calendar.running_totals(web_kpis.new_users(store), "new_users", "total_users", last_store_day(store))


def total_members(spark, tables_dir):
    store = event_store(spark, tables_dir)
    daily = web_kpis.new_members(store, _registry(spark, tables_dir))
    return web_calendar.running_totals(daily, "new_members", "total_members", last_store_day(store))


def register_members(spark, tables_dir, day=None):
    """New registry version after registering the members first seen on ``day`` (default: last store day)."""
    store = event_store(spark, tables_dir)
    day = day or last_store_day(store)
    registry = warehouse.register_members(store, _registry(spark, tables_dir), day)
    base = fresh_work_path(spark, "member_registry")
    write_snapshot(registry, base)
    return read_snapshot(spark, base).select("member_id", "last_visit_date", "created")


def event_store_day_scan(spark, tables_dir, start=None, end=None):
    store = event_store(spark, tables_dir)
    if start is None:
        start = last_store_day(store)
    if end is None:
        end = start + dt.timedelta(days=1)
    return warehouse.scan_days(store, start, end)


def date_dimension(spark, tables_dir):
    return web_calendar.date_dimension(event_store(spark, tables_dir))


def assign_dimension_keys(spark, tables_dir, existing: DataFrame | None = None):
    store = event_store(spark, tables_dir)
    if existing is None:
        existing = spark.createDataFrame([], "dimension string, natural_key string, id bigint")
    keys = warehouse.assign_dimension_keys(warehouse.dimension_members(store), existing)
    base = fresh_work_path(spark, "dimensions")
    write_snapshot(keys, base)
    return read_snapshot(spark, base).select("dimension", "natural_key", "id")


def _platform_updates(store: DataFrame, registry: DataFrame) -> list[DataFrame]:
    last = last_store_day(store)
    nu = web_kpis.new_users(store)
    nm = web_kpis.new_members(store, registry)
    return [
        nu,
        web_kpis.active_users(store),
        web_kpis.active_members(store),
        nm,
        web_kpis.session_stats(store),
        web_calendar.running_totals(nu, "new_users", "total_users", last).select("day", "platform", "total_users"),
        web_calendar.running_totals(nm, "new_members", "total_members", last).select("day", "platform", "total_members"),
    ]


def kpi_updates(spark, tables_dir) -> list[DataFrame]:
    """The daily KPI results that feed the wide stats table."""
    return _platform_updates(event_store(spark, tables_dir), _registry(spark, tables_dir))


def upsert_kpi_stats(spark, tables_dir):
    """Wide daily stats table after applying every KPI job's update; written as a new snapshot."""
    stats = warehouse.apply_updates(warehouse.empty_stats(spark), kpi_updates(spark, tables_dir))
    base = fresh_work_path(spark, "stats")
    write_snapshot(stats, base)
    return read_snapshot(spark, base).select(*warehouse.STATS_KEYS, *warehouse.STATS_METRICS, "created")


def running_totals_by_browser(spark, tables_dir):
    """New users and members per platform and browser with totals carried over days without new ones."""
    last = last_store_day(event_store(spark, tables_dir))
    return web_calendar.running_totals_by_browser(new_users_by_browser(spark, tables_dir),
                                                  new_members_by_browser(spark, tables_dir), last)


def upsert_browser_stats(spark, tables_dir):
    """Wide daily stats table by platform and browser; a rerun updates the rows of the last published version.

    The two daily counts of new users and members come from their own jobs, so days
    that only carry a total on have none.
    """
    keys, metrics = warehouse.BROWSER_STATS_KEYS, warehouse.BROWSER_STATS_METRICS
    jobs = (new_users_by_browser, active_users_by_browser, active_members_by_browser, new_members_by_browser,
            sessions_by_browser, page_views_by_browser)
    totals = running_totals_by_browser(spark, tables_dir).select(*keys, "total_users", "total_members")
    base = f"{store_root(spark, tables_dir)}/browser_stats"
    stored = read_snapshot(spark, base) if current_snapshot(spark, base) else warehouse.empty_stats(spark, keys, metrics)
    updates = [*[job(spark, tables_dir) for job in jobs], totals]
    version = write_snapshot(warehouse.apply_updates(stored, updates, keys=keys, metrics=metrics), base)
    return spark.read.parquet(version).select(*keys, *metrics, "created")


# ---- journeys over several events ------------------------------------------


def page_transitions(spark, tables_dir, n: int = 10):
    return web_journeys.page_transitions(event_store(spark, tables_dir), n)


def session_source_conversion(spark, tables_dir):
    return web_journeys.session_source_conversion(event_store(spark, tables_dir),
                                                  read_table(spark, tables_dir, "referrer_rules"))


def visitor_retention(spark, tables_dir):
    return web_journeys.visitor_retention(event_store(spark, tables_dir))


def daily_order_revenue(spark, tables_dir):
    return web_journeys.daily_order_revenue(event_store(spark, tables_dir))


def approx_daily_active_users(spark, tables_dir, rsd: float = 0.01, exact_below: int = 1000):
    """Estimated distinct daily visitors by platform and all, exact for small groups.

    Sketches (HyperLogLog++) give the counts in one pass without shuffling visitor
    ids; groups whose estimate is below ``exact_below`` are recounted exactly
    from their own rows only.
    """
    return web_kpis.approx_active_users(event_store(spark, tables_dir), rsd, exact_below)


def _nightly_kpis(events: DataFrame, history: DataFrame, registry: DataFrame, rules: DataFrame) -> dict[str, DataFrame]:
    """Every daily report table of the days in ``events``; ``history`` tells when a member first came."""
    days = events.select("day").distinct()
    new_members = {by_browser: web_kpis.new_members(history, registry, by_browser).join(F.broadcast(days), "day", "left_semi") for by_browser in (False, True)}
    return {
        "new_users": web_kpis.new_users(events), "new_users_by_browser": web_kpis.new_users(events, by_browser=True),
        "active_users": web_kpis.active_users(events), "active_users_by_browser": web_kpis.active_users(events, by_browser=True),
        "active_members": web_kpis.active_members(events), "active_members_by_browser": web_kpis.active_members(events, by_browser=True),
        "new_members": new_members[False], "new_members_by_browser": new_members[True],
        "session_stats": web_kpis.session_stats(events), "sessions_by_browser": web_kpis.session_stats(events, by_browser=True),
        "hourly_active_users": web_kpis.hourly_active_users(events), "hourly_sessions": web_kpis.hourly_sessions(events),
        "hourly_session_length": web_kpis.hourly_session_length(events), "page_views_by_browser": web_kpis.page_views_by_browser(events),
        "location_stats": web_kpis.location_stats(events), "inbound_stats": web_kpis.inbound_stats(events, rules),
        "inbound_bounces": web_kpis.inbound_bounces(events, rules),
    }


def nightly_table(spark, tables_dir, name: str) -> str:
    """Where the nightly job keeps one of its tables: its event store, a report table, the stats or the member registry."""
    return published_path(spark, f"nightly/{name}", tables_dir)


def web_kpi_daily_refresh(spark, tables_dir, day=None):
    """Nightly job for one day folder (by default the last): add its beacons to the event store, recompute the
    report tables of the days that got events, register new members and bring the wide stats table up to date.

    Everything is kept between nights. The first night also adds all earlier folders. Late lines refresh their own
    day too, and a repeated night changes nothing. Returns the wide stats table.
    """
    raw, ip_ranges, registry = _raw(spark, tables_dir), read_table(spark, tables_dir, "ip_ranges"), _registry(spark, tables_dir)
    day = day or raw.select(F.max("log_date").alias("d")).first()["d"]
    root = nightly_table(spark, tables_dir, "events")
    before = live_parts(spark, root)
    folder = F.col("log_date") == F.lit(day) if before else F.col("log_date") <= F.lit(day)
    tracking.run_tracking_etl(raw.where(folder), ip_ranges, root, nightly_table(spark, tables_dir, "quarantine"))
    refreshed = [d for d, parts in live_parts(spark, root).items() if parts != before.get(d)]
    compact(spark, root)

    history = read_events(spark, root)
    kpis = _nightly_kpis(read_days(spark, root, refreshed), history, registry, read_table(spark, tables_dir, "referrer_rules"))
    for name, rows in kpis.items():
        write_daily(rows, nightly_table(spark, tables_dir, name))
    members = warehouse.register_members(history, registry, day)
    write_snapshot(members, nightly_table(spark, tables_dir, "member_registry"))

    stored = {name: spark.read.schema(kpis[name].schema).parquet(nightly_table(spark, tables_dir, name))
              for name in ("new_users", "active_users", "active_members", "new_members", "session_stats")}
    last = last_store_day(history)
    totals = [web_calendar.running_totals(stored[f"new_{who}"], f"new_{who}", f"total_{who}", last).select("day", "platform", f"total_{who}")
              for who in ("users", "members")]
    stats = nightly_table(spark, tables_dir, "stats")
    earlier = read_snapshot(spark, stats) if current_snapshot(spark, stats) else warehouse.empty_stats(spark)
    version = write_snapshot(warehouse.apply_updates(earlier, [*stored.values(), *totals]), stats)
    return spark.read.parquet(version).select(*warehouse.STATS_KEYS, *warehouse.STATS_METRICS, "created")


# ---- reference SQL (DuckDB, over views named as the input tables) ---------------

REGION_SPLIT_SQL = """
WITH r AS (SELECT start_ip, end_ip, location, strpos(location, '省') AS pp, substr(location, 1, 2) AS two FROM ip_ranges),
c AS (
  SELECT *,
    CASE WHEN strpos(location, '局域网') > 0 THEN 1 WHEN pp > 1 THEN 2 WHEN starts_with(location, '内蒙') THEN 3
         WHEN two IN ('广西', '西藏', '宁夏', '新疆') THEN 4 WHEN two IN ('上海', '北京', '天津', '重庆') THEN 5
         WHEN two IN ('香港', '澳门') THEN 6 ELSE 0 END AS rule
  FROM r
),
p AS (
  SELECT *,
    CASE rule WHEN 1 THEN '上海市' WHEN 2 THEN substr(location, 1, pp) WHEN 3 THEN '内蒙古自治区' WHEN 4 THEN two
              WHEN 5 THEN two || '市' WHEN 6 THEN two || '特别行政区' END AS province,
    CASE rule WHEN 2 THEN regexp_extract(substr(location, pp + 1), '^(.*?市)', 1)
              WHEN 3 THEN regexp_extract(substr(location, 4), '^(.*?市)', 1)
              WHEN 4 THEN regexp_extract(substr(location, 3), '^(.*?市)', 1)
              WHEN 5 THEN coalesce(nullif(regexp_extract(substr(location, 4), '^(.*?区)', 1), ''),
                                   regexp_extract(substr(location, 4), '^(.*?县)', 1)) END AS city
  FROM c
)
SELECT start_ip, end_ip, location, CASE WHEN rule > 0 THEN '中国' ELSE 'unknown' END AS country,
       coalesce(province, 'unknown') AS province, coalesce(nullif(city, ''), 'unknown') AS city
FROM p
"""

BEIJING_RANGES_SQL = """
SELECT start_ip, end_ip,
       concat_ws('.', (start_ip >> 24) & 255, (start_ip >> 16) & 255, (start_ip >> 8) & 255, start_ip & 255) AS start_text,
       concat_ws('.', (end_ip >> 24) & 255, (end_ip >> 16) & 255, (end_ip >> 8) & 255, end_ip & 255) AS end_text,
       location, area
FROM ip_ranges WHERE strpos(location, '北京') > 0 OR strpos(area, '北京') > 0
"""
