"""Web-analytics jobs against the brute-force reference in web_reference.py."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import duckdb
import pytest

from tests import web_reference as ref
from tests.compare import normalized
from trailmetrics.plans import web


def _lines(tables_dir):
    con = duckdb.connect()
    return [r[0] for r in con.execute(f"SELECT line FROM read_parquet('{tables_dir}/tracking_log.parquet')").fetchall()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    tables_dir = os.path.join(root, request.param)
    lines = _lines(tables_dir)
    return tables_dir, lines, ref.event_rows(lines)


def _kpi_rows(rows, counted):
    return [r for r in rows if r["platform"] is not None and r[counted] is not None and r[counted].strip()]


def test_validate_events(spark, case):
    tables_dir, lines, _ = case
    want = Counter(ref.parse(line)[0] for line in lines)
    got = {r["reason"]: r["lines"] for r in web.validate_events(spark, tables_dir).collect()}
    assert got == dict(want)


def test_parse_tracking_log(spark, case):
    tables_dir, lines, _ = case
    want = Counter()
    for line in lines:
        reason, ip, ms, host, params = ref.parse(line)
        if reason != "malformed":
            want[(ip, ms, host, tuple(sorted(params.items())))] += 1
    got = Counter((r["ip"], r["server_ms"], r["host"], tuple(sorted(r["params"].items())))
                  for r in web.parse_tracking_log(spark, tables_dir).collect())
    assert got == want


def test_dedupe_events(spark, case):
    tables_dir, lines, _ = case
    want = Counter()
    for line in lines:
        reason, _ip, ms, _host, params = ref.parse(line)
        if reason == "accepted":
            want[(ms, params.get("u_ud"), params.get("u_mid"), params.get("en"))] += 1
    got = {(r["server_ms"], r["visitor_id"], r["member_id"], r["event"]): r["copies"]
           for r in web.dedupe_events(spark, tables_dir).collect()}
    assert got == dict(want)


def test_event_store_columns(spark, case):
    tables_dir, _, rows = case
    cols = ["event", "platform", "visitor_id", "session_id", "member_id", "url", "referrer", "title", "ip"]
    want = Counter((r["day"].isoformat(), r["ms"], *[r[c] for c in cols]) for r in rows)
    got = Counter((r["day"].isoformat(), int(r["ts"].timestamp() * 1000 + 0.5), *[r[c] for c in cols])
                  for r in web.event_store(spark, tables_dir).collect())
    assert got == want


def test_geolocate_events(spark, case):
    tables_dir, lines, _ = case
    from trailmetrics.plans.web import REGION_SPLIT_SQL
    from tests.compare import duckdb_rows
    _, regions = duckdb_rows(tables_dir, REGION_SPLIT_SQL)
    table = ref.RangeTable([(s, e, (c, p, ci)) for s, e, _loc, c, p, ci in regions])
    want = Counter()
    for line in lines:
        reason, ip, ms, _host, _params = ref.parse(line)
        if reason == "accepted":
            hit = table.find(ref.ip_number(ip))
            want[(ms, ip) + (hit[2] if hit else ("unknown", "unknown", "unknown"))] += 1
    got = Counter((r["server_ms"], r["ip"], r["country"], r["province"], r["city"])
                  for r in web.geolocate_events(spark, tables_dir).collect())
    assert got == want


def _distinct_by_platform(rows, id_col, value_name):
    sets = defaultdict(set)
    for platform, r in ref.with_all(rows):
        sets[(r["day"], platform)].add(r[id_col])
    return Counter({(d, p, len(v)) for (d, p), v in sets.items()})


def _got(df, cols):
    return normalized([[row[c] for c in cols] for row in df.collect()])


def test_active_and_new_users(spark, case):
    tables_dir, _, rows = case
    base = _kpi_rows(rows, "visitor_id")
    want = normalized(_distinct_by_platform(base, "visitor_id", "active_users"))
    assert _got(web.active_users(spark, tables_dir), ["day", "platform", "active_users"]) == want
    launches = [r for r in base if r["event"] == "e_l"]
    want = normalized(_distinct_by_platform(launches, "visitor_id", "new_users"))
    assert _got(web.new_users(spark, tables_dir), ["day", "platform", "new_users"]) == want


def test_active_members(spark, case):
    tables_dir, _, rows = case
    base = [r for r in _kpi_rows(rows, "member_id") if r["event"] == "e_pv"]
    want = normalized(_distinct_by_platform(base, "member_id", "active_members"))
    assert _got(web.active_members(spark, tables_dir), ["day", "platform", "active_members"]) == want


def test_new_members(spark, case):
    tables_dir, _, rows = case
    con = duckdb.connect()
    registry = {r[0] for r in con.execute(f"SELECT member_id FROM read_parquet('{tables_dir}/member_registry.parquet')").fetchall()}
    import re
    base = [r for r in _kpi_rows(rows, "member_id") if re.fullmatch(r"[0-9a-zA-Z]{1,32}", r["member_id"])
            and r["member_id"] not in registry]
    first = {}
    for r in base:
        first[r["member_id"]] = min(first.get(r["member_id"], r["day"]), r["day"])
    base = [r for r in base if r["day"] == first[r["member_id"]]]
    want = normalized(_distinct_by_platform(base, "member_id", "new_members"))
    assert _got(web.new_members(spark, tables_dir), ["day", "platform", "new_members"]) == want


def _session_rows(rows):
    out = []
    for r in _kpi_rows(rows, "session_id"):
        out.append({**r, "session": r["session_id"].strip()})
    return out


def test_session_stats(spark, case):
    tables_dir, _, rows = case
    spans = defaultdict(list)
    for platform, r in ref.with_all(_session_rows(rows)):
        spans[(r["day"], platform, r["session"])].append(r["ms"])
    totals = defaultdict(lambda: [0, 0])
    for (d, p, _s), ms in spans.items():
        span = max(ms) - min(ms)
        totals[(d, p)][0] += 1
        totals[(d, p)][1] += 0 if span > 86_400_000 else span
    want = normalized([(d, p, n, ref.ceil_seconds(t)) for (d, p), (n, t) in totals.items()])
    assert _got(web.session_stats(spark, tables_dir), ["day", "platform", "sessions", "session_length_s"]) == want


def test_hourly_sessions_and_length(spark, case):
    tables_dir, _, rows = case
    spans = defaultdict(list)
    for platform, r in ref.with_all(_session_rows(rows)):
        spans[(r["day"], platform, r["hour"], r["session"])].append(r["ms"])
    counts = defaultdict(lambda: [0] * 24)
    lengths = defaultdict(lambda: [0] * 24)
    for (d, p, h, _s), ms in spans.items():
        counts[(d, p)][h] += 1
        lengths[(d, p)][h] += max(ms) - min(ms)
    cols = ["day", "platform"] + [f"h{h:02d}" for h in range(24)]
    want = normalized([(d, p, *v) for (d, p), v in counts.items()])
    assert _got(web.hourly_sessions(spark, tables_dir), cols) == want
    want = normalized([(d, p, *[ref.ceil_seconds(x) for x in v]) for (d, p), v in lengths.items()])
    assert _got(web.hourly_session_length(spark, tables_dir), cols) == want


def test_hourly_active_users(spark, case):
    tables_dir, _, rows = case
    sets = defaultdict(lambda: [set() for _ in range(24)])
    for platform, r in ref.with_all(_kpi_rows(rows, "visitor_id")):
        sets[(r["day"], platform)][r["hour"]].add(r["visitor_id"])
    cols = ["day", "platform"] + [f"h{h:02d}" for h in range(24)]
    want = normalized([(d, p, *[len(s) for s in v]) for (d, p), v in sets.items()])
    assert _got(web.hourly_active_users(spark, tables_dir), cols) == want


BUCKETS = [(1, 2), (2, 3), (3, 4), (4, 5), (5, 10), (10, 30), (30, 60), (60, 10**12)]


@pytest.mark.parametrize("counted", ["visitor_id", "session_id"])
def test_view_depth(spark, case, counted):
    tables_dir, _, rows = case
    n = Counter()
    for r in _kpi_rows(rows, counted):
        if r["event"] == "e_pv" and r["url"] is not None:
            n[(r["day"], r["platform"], r[counted])] += 1
    table = defaultdict(lambda: [0] * 8)
    for (d, p, _id), c in n.items():
        i = next(i for i, (lo, hi) in enumerate(BUCKETS) if lo <= c < hi)
        table[(d, p)][i] += 1
        table[(d, "all")][i] += 1
    cols = ["day", "platform", "pv1", "pv2", "pv3", "pv4", "pv5_10", "pv10_30", "pv30_60", "pv60_plus"]
    want = normalized([(d, p, *v) for (d, p), v in table.items()])
    job = web.view_depth_by_user if counted == "visitor_id" else web.view_depth_by_session
    assert _got(job(spark, tables_dir), cols) == want


def _rules(tables_dir):
    con = duckdb.connect()
    return con.execute(
        f"SELECT rule_id, url FROM read_parquet('{tables_dir}/referrer_rules.parquet') "
        "WHERE rule_type = 0 AND rule_id NOT IN (1, 2) AND url IS NOT NULL ORDER BY rule_id"
    ).fetchall()


def test_inbound_stats_and_bounces(spark, case):
    tables_dir, _, rows = case
    rules = _rules(tables_dir)
    views = [dict(r, source=ref.source_id(r["referrer"], rules)) for r in _kpi_rows(rows, "session_id")
             if r["event"] == "e_pv" and r["referrer"] is not None]
    visitors, sessions = defaultdict(set), defaultdict(set)
    for platform, r in ref.with_all(v for v in views if v["visitor_id"] is not None and v["visitor_id"].strip()):
        if r["source"] != 0:
            for src in (r["source"], 1):
                visitors[(r["day"], platform, src)].add(r["visitor_id"])
                sessions[(r["day"], platform, src)].add(r["session_id"])
    want = normalized([(d, p, s, len(visitors[(d, p, s)]), len(sessions[(d, p, s)])) for (d, p, s) in visitors])
    assert _got(web.inbound_stats(spark, tables_dir), ["day", "platform", "source_id", "visitors", "sessions"]) == want

    by_session = defaultdict(list)
    for platform, r in ref.with_all(views):
        by_session[(r["day"], platform, r["session_id"])].append((r["ms"], r["source"], r["url"] or ""))
    bounces = Counter()
    groups = set()
    for (d, p, _s), seq in by_session.items():
        groups.add((d, p))
        seq.sort()
        for i, (_ms, src, _u) in enumerate(seq):
            if src == 0:
                continue
            nxt = seq[i + 1][1] if i + 1 < len(seq) else None
            bounces[(d, p, src)] += 0
            if nxt is None or nxt != 0:
                bounces[(d, p, src)] += 1
            if nxt is None:
                bounces[(d, p, 1)] += 1
    for d, p in groups:
        bounces[(d, p, 1)] += 0
    want = normalized([(d, p, s, n) for (d, p, s), n in bounces.items()])
    assert _got(web.inbound_bounces(spark, tables_dir), ["day", "platform", "source_id", "bounces"]) == want


def test_sessionize_visits(spark, case):
    tables_dir, _, rows = case
    per_visitor = defaultdict(list)
    for r in rows:
        if r["visitor_id"] is not None:
            per_visitor[r["visitor_id"]].append(r["ms"])
    want = []
    for v, times in per_visitor.items():
        times.sort()
        sessions = [[times[0]]]
        for prev, cur in zip(times, times[1:]):
            if cur - prev > 360_000:
                sessions.append([cur])
            else:
                sessions[-1].append(cur)
        for i, s in enumerate(sessions, 1):
            want.append((v, i, s[0], s[-1], len(s)))
    got = [(r["visitor_id"], r["session_no"], int(r["start_ts"].timestamp() * 1000 + 0.5),
            int(r["end_ts"].timestamp() * 1000 + 0.5), r["events"]) for r in web.sessionize_visits(spark, tables_dir).collect()]
    assert Counter(got) == Counter(want)


def test_total_users_runs_over_dense_calendar(spark, case):
    tables_dir, _, rows = case
    daily = {(r["day"], r["platform"]): r["new_users"] for r in web.new_users(spark, tables_dir).collect()}
    last = max(r["day"] for r in rows)
    out = web.total_users(spark, tables_dir).collect()
    by_platform = defaultdict(list)
    for r in out:
        by_platform[r["platform"]].append(r)
    import datetime as dt
    for p, rs in by_platform.items():
        rs.sort(key=lambda r: r["day"])
        first = min(d for (d, pp) in daily if pp == p)
        assert rs[0]["day"] == first and rs[-1]["day"] == last
        assert len(rs) == (last - first).days + 1
        running = 0
        for r in rs:
            running += daily.get((r["day"], p), 0)
            assert r["new_users"] == daily.get((r["day"], p), 0)
            assert r["total_users"] == running
    assert all(isinstance(r["day"], dt.date) for r in out)


def test_reason_only_pass_matches_full_parse(spark, case):
    from trailmetrics.operators import tracking
    from trailmetrics.sources.tracking import line_reasons
    tables_dir, _, _ = case
    raw = spark.read.parquet(os.path.join(tables_dir, "tracking_log.parquet"))
    full = Counter((r["line"], r["reason"]) for r in tracking.parsed_lines(raw).select("line", "reason").collect())
    light = Counter((r["line"], r["reason"]) for r in line_reasons(raw).select("line", "reason").collect())
    assert full == light
