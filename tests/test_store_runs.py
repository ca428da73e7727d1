"""Runs over a few invented lines: late lines, unusable times, empty results and whole-value patterns."""

import datetime as dt
import re

from pyspark.sql import functions as F

from trailmetrics import schemas
from trailmetrics.operators import calls, event_parts, referrers, tracking, web_kpis
from trailmetrics.session import fresh_work_path, inputs_fingerprint
from trailmetrics.sources import sinks

NOON = 1_710_504_000  # 15 March 2024, 12:00 UTC
DAY = dt.date(2024, 3, 15)


def line(seconds: int, visitor: str, more: str = "") -> str:
    return f"1.2.3.4^A{seconds}.000^Ashop^A/t.gif?en=e_pv&u_ud={visitor}&p_url=%2Fhome{more}"


def run(spark, rows, base, **options):
    log = spark.createDataFrame(rows, "log_date date, line string")
    ranges = spark.createDataFrame([], "start_ip long, end_ip long, location string, area string")
    counts = tracking.run_tracking_etl(log, ranges, f"{base}/events", f"{base}/quarantine", **options)
    if options.get("whole_log"):
        return counts, spark.read.schema(schemas.EVENT_STORE).parquet(f"{base}/events")
    return counts, event_parts.read_events(spark, f"{base}/events")


def test_late_lines_join_the_stored_rows_of_their_day(spark):
    base = fresh_work_path(spark, "late-lines")
    run(spark, [(DAY, line(NOON + i, f"v{i}")) for i in range(4)] + [(DAY, "broken")], base)
    next_day = DAY + dt.timedelta(days=1)
    late = [(next_day, line(NOON + 9, "late")), (next_day, line(NOON, "v0", "&pl=ios")), (next_day, line(NOON + 86_400, "v1")), (next_day, "broken")]
    for _ in range(2):
        _, store = run(spark, late, base)
        assert sorted((r.day, r.visitor_id) for r in store.collect()) == [
            (DAY, "late"), (DAY, "v0"), (DAY, "v1"), (DAY, "v2"), (DAY, "v3"), (next_day, "v1")]
        assert [r.platform for r in store.where("visitor_id = 'v0'").collect()] == ["ios"]
    assert spark.read.parquet(f"{base}/quarantine").count() == 2


def test_merging_files_changes_nothing_that_is_read(spark):
    log = [(DAY + dt.timedelta(days=d), line(NOON + 86_400 * (d - late) + i, f"v{i}", f"&tt={d}")) for d in range(4) for late in (0, 1) for i in range(3)]
    stores = []
    for order in (range(4), (3, 1, 0, 2, 1)):
        base = fresh_work_path(spark, "parts")
        for d in order:
            run(spark, [row for row in log if row[0] == DAY + dt.timedelta(days=d)], base)
        stores.append(f"{base}/events")
    before = [sorted(map(str, event_parts.read_events(spark, store).collect())) for store in stores]
    assert before[0] == before[1] and len(before[0]) == 15
    open_reader = event_parts.read_events(spark, stores[1])
    merged = event_parts.compact(spark, stores[1])
    assert merged == [DAY + dt.timedelta(days=d) for d in range(3)]
    assert all(len(parts) == 1 for parts in event_parts.live_parts(spark, stores[1]).values())
    for reader in (open_reader, event_parts.read_events(spark, stores[1])):
        assert sorted(map(str, reader.collect())) == before[0]
    assert event_parts.compact(spark, stores[1]) == []
    late = event_parts.late_event_report(event_parts.read_events(spark, stores[1]))
    assert [tuple(r) for r in late.sort("day").collect()] == [(DAY - dt.timedelta(days=1), 3, 3)] + [(DAY + dt.timedelta(days=d), 3, 0) for d in range(4)]
    assert event_parts.read_events(spark, stores[1], DAY, DAY + dt.timedelta(days=2)).select("day").distinct().count() == 2


def test_times_without_a_date_are_quarantined(spark):
    base = fresh_work_path(spark, "far-future")
    counts, store = run(spark, [(DAY, line(NOON, "v")), (DAY, line(10_000_000_000_000, "w"))], base, whole_log=True)
    assert (counts["accepted"], counts["rejected"], store.count()) == (1, 1, 1)
    assert [r.reason for r in spark.read.parquet(f"{base}/quarantine").collect()] == ["unusable_time"]


def test_empty_kpis_are_published(spark):
    empty = spark.createDataFrame([], "day date, platform string, users long")
    assert sinks.publish_daily(empty, "no-kpis", "none").collect() == []


def test_published_days_are_replaced_and_others_stay(spark):
    rows = [(DAY, "all", 1), (DAY, "ios", 1), (DAY + dt.timedelta(days=1), "all", 2)]
    first = sinks.publish_daily(spark.createDataFrame(rows, "day date, platform string, users long"), "replaced-kpis", "somewhere")
    sinks.publish_daily(spark.createDataFrame([(DAY, "all", 5)], "day date, platform string, users long"), "replaced-kpis", "somewhere")
    stored = spark.read.parquet(sinks.published_path(spark, "replaced-kpis", "somewhere")).select("day", "platform", "users")
    assert sorted(map(tuple, stored.collect())) == [(DAY, "all", 5), (DAY + dt.timedelta(days=1), "all", 2)]
    assert sorted(map(tuple, first.collect())) == rows


def test_page_views_without_a_visitor_count(spark):
    base = fresh_work_path(spark, "no-visitor")
    _, store = run(spark, [(DAY, line(NOON, "", "&pl=ios")), (DAY, line(NOON + 1, "v", "&pl=ios"))], base)
    views = web_kpis.page_views_by_browser(store).where("platform = 'ios' and browser_version = 'all'")
    assert [r.page_views for r in views.collect()] == [2]


def test_patterns_match_whole_values(spark):
    values = spark.createDataFrame([("abc\n",), ("abc",)], "v string")
    assert values.where(F.col("v").rlike(web_kpis.MEMBER_ID_PATTERN)).count() == 1
    messages = spark.createDataFrame([(1, "13800000001\t13800000002\t20240101120000\t0054\n")], "msg_offset long, value string")
    assert calls.parse_call_messages(messages).where("reason is null").count() == 0


def test_referrer_rules_are_read_as_the_engine_reads_them(spark):
    rules = spark.createDataFrame([(3, r"\p{L}+\.example\.com", 0), (4, "(?P<x>a)", 0), (5, "b[.]test", 0)], "rule_id long, url string, rule_type int")
    events = spark.createDataFrame([("http://über.example.com/",), ("http://b.test/",), ("http://c.test/",)], "referrer string")
    found = {r.host: r.source_id for r in referrers.classify_referrers(events, rules).collect()}
    assert found == {"über.example.com": 3, "b.test": 5, "c.test": 2}


def test_fingerprint_follows_the_files(spark):
    path = fresh_work_path(spark, "fingerprint")
    spark.range(3).write.parquet(path)
    before = inputs_fingerprint([path])
    assert before == inputs_fingerprint([path])
    spark.range(4).write.mode("append").parquet(path)
    assert before != inputs_fingerprint([path])


def test_source_rules_are_looked_up(spark):
    """Many plain rules, masks, prefixes, patterns and odd hosts against trying every rule."""
    rules = [(1, "all", -1), (2, "other", -1), (9, "www.google.test", 0), (8, "www.google.test", 0), (7, "off.test", 1), (3, "a.b", 0), (4, "s[0-9]+[.]test", 0),
             (5, "(", 0), (6, "é.x", 0), (2, "x", 0), (11, "x.y|long[.]host", 0)] + [(100 + i, f"shop{i}.test", 0) for i in range(300)]
    hosts = ["www.google.test", "wwwxgoogle.test", "www.google.testing", "www.google", "off.test", "a-b", "a.bc", "aXb", "a\nb", "s12.test", "s12.testx", "éax", "(", "(x", "x.y", "xzy",
             "long.host", "shop7.test", "shop7-test", "shop12.test.more", "www.shopdemo.test", "", "🙂.b", "none"]

    def source(host: str) -> int:
        if host in ("", "www.shopdemo.test"):
            return 0
        found = []
        for number, url, kind in rules:
            try:
                whole = re.fullmatch(url, host) is not None
            except re.error:
                whole = False
            if kind == 0 and number > 2 and (host.startswith(url) or whole):
                found.append(number)
        return min(found, default=2)

    events = spark.createDataFrame([(i, f"http://{host}/page") for i, host in enumerate(hosts * 2)], "n int, referrer string")
    got = referrers.classify_referrers(events, spark.createDataFrame(rules, "rule_id long, url string, rule_type int")).collect()
    assert {r.n: (r.host, r.source_id) for r in got} == {i: (host, source(host)) for i, host in enumerate(hosts * 2)}


def test_visitors_of_weeks_and_months_from_daily_summaries(spark):
    rows = [(DAY + dt.timedelta(days=d), platform, f"v{(d * 37 + i) % size}") for platform, size in (("ios", 90), ("web", 20_000)) for d in range(0, 40, 3) for i in range(size // 3)]
    rows += [(dt.date(2024, 3, 2), "tv", "a"), (dt.date(2024, 3, 3), "tv", "a"), (dt.date(2024, 3, 3), "tv", "b"), (DAY, None, "c"), (DAY, "tv", " ")]
    expected: dict[tuple, set] = {}
    for day, platform, visitor in rows:
        if platform and visitor.strip():
            for grain, start in (("week", day - dt.timedelta(days=(day.weekday() + 1) % 7)), ("month", day.replace(day=1))):
                for p in (platform, "all"):
                    expected.setdefault((grain, start, p), set()).add(visitor)
    summaries = web_kpis.visitor_summaries(spark.createDataFrame(rows, "day date, platform string, visitor_id string"))
    got = {(r.grain, r.period_start, r.platform): r.est_active_users for r in web_kpis.period_active_users(summaries).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k] == len(v) if len(v) <= 100 else abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in expected.items())


def test_events_are_built_once_while_the_store_is_written(spark, tmp_path):
    built = spark.sparkContext.accumulator(0)

    def titled(number):
        built.add(1)
        return f"page {number}"

    columns = {f.name: F.lit(None).cast(f.dataType) for f in schemas.EVENT_STORE}
    columns |= {"day": F.date_add(F.lit("2024-03-01").cast("date"), (F.col("id") % 3).cast("int")), "ts": F.timestamp_seconds("id"),
                "title": F.udf(titled, "string")("id")}
    tracking.write_event_store(spark.range(200).select(*[c.alias(name) for name, c in columns.items()]), str(tmp_path / "events"))
    assert spark.read.parquet(str(tmp_path / "events")).select("day", "title").distinct().count() == 200
    assert built.value == 200
