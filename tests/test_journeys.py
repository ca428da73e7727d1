"""Page steps, conversion, retention, revenue and browser totals, on made-up events and against plain Python."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tests.test_examples import store, ts
from trailmetrics.operators import warehouse, web_journeys
from trailmetrics.plans import web

DAY = dt.date(2024, 3, 1)


def test_page_transitions_follow_view_order(spark):
    rows = [dict(session_id=" s ", url=u, ts=ts(3, m, 0)) for m, u in enumerate("ababb")]
    got = [(r["rank"], r["from_url"], r["to_url"], r["transitions"])
           for r in web_journeys.page_transitions(store(spark, rows)).orderBy("rank").collect()]
    assert got == [(1, "a", "b", 2), (2, "b", "a", 1), (3, "b", "b", 1)]


def test_session_converts_for_sources_seen_before_the_charge(spark):
    rules = spark.createDataFrame([(3, "a.test", 0), (4, "b.test", 0)], "rule_id long, url string, rule_type int")
    rows = [dict(session_id="s", referrer="http://a.test/", ts=ts(3, 0, 0)),
            dict(session_id="s", event="e_cs", ts=ts(3, 1, 0)),
            dict(session_id="s", referrer="http://b.test/", ts=ts(3, 2, 0))]
    got = {tuple(r) for r in web_journeys.session_source_conversion(store(spark, rows), rules).collect()}
    assert got == {(1, 1, 1, 1.0), (3, 1, 1, 1.0), (4, 1, 0, 0.0)}
    none = web_journeys.session_source_conversion(store(spark, rows[1:2]), rules).collect()
    assert [tuple(r) for r in none] == [(1, 0, 0, None)]


def test_later_update_wins_and_created_stays(spark):
    first = spark.createDataFrame([(DAY, "all", 5, 7)], "day date, platform string, new_users long, sessions long")
    second = spark.createDataFrame([(DAY, "all", 6)], "day date, platform string, new_users long")
    old = warehouse.apply_updates(warehouse.empty_stats(spark), [first], dt.date(2024, 4, 1))
    row = warehouse.apply_updates(old, [second], dt.date(2024, 4, 2)).first()
    assert (row["new_users"], row["sessions"], row["total_users"], row["created"]) == (6, 7, None, dt.date(2024, 4, 1))


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_retention_and_revenue_equal_plain_python(spark, request, folder):
    tables = request.getfixturevalue(folder)
    events = web.tracking_log_etl(spark, tables).select("day", "event", "platform", "visitor_id", "params").collect()
    days = defaultdict(set)
    for e in events:
        if e["visitor_id"] is not None:
            days[e["visitor_id"]].add(e["day"])
    size = Counter(min(d) for d in days.values())
    back = Counter((min(d), (x - min(d)).days) for d in days.values() for x in d)
    want = {(c, n, size[c], k, k / size[c]) for (c, n), k in back.items()}
    assert {tuple(r) for r in web.visitor_retention(spark, tables).collect()} == want

    sums = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for e in events:
        text = (e["params"].get("cua") or "").strip()
        if e["event"] in ("e_cs", "e_cr") and text.lstrip("+-").replace(".", "", 1).isdecimal():
            currency = e["params"].get("cut") or ""
            sums[e["day"], e["platform"], currency if currency.strip() else None][e["event"] == "e_cr"] += Decimal(text)
    want = {(*k, a, b, a - b) for k, (a, b) in sums.items()}
    assert {tuple(r) for r in web.daily_order_revenue(spark, tables).collect()} == want


def test_browser_stats_keep_one_row_per_key_on_a_rerun(spark, tables_dir):
    web.upsert_browser_stats(spark, tables_dir)
    rows = web.upsert_browser_stats(spark, tables_dir).collect()
    keys = [tuple(r[k] for k in warehouse.BROWSER_STATS_KEYS) for r in rows]
    assert len(keys) == len(set(keys))
    views = {tuple(r[k] for k in warehouse.BROWSER_STATS_KEYS): r["page_views"]
             for r in web.page_views_by_browser(spark, tables_dir).collect()}
    assert {k: r["page_views"] for k, r in zip(keys, rows) if r["page_views"] is not None} == views
    totals = defaultdict(int)
    for r in sorted(web.running_totals_by_browser(spark, tables_dir).collect(), key=lambda r: r["day"]):
        group = r["platform"], r["browser"], r["browser_version"]
        totals[group] += r["new_users"]
        assert r["total_users"] == totals[group]
