"""Small hand-built inputs for the boundary cases of each rule."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from trailmetrics.functions.regions import split_location
from trailmetrics.operators import batch, calls, recommend, web_kpis
from trailmetrics.sources.tracking import parse_lines

DAY = dt.date(2024, 3, 5)


def ts(hh, mm, ss, ms=0):
    return dt.datetime(2024, 3, 5, hh, mm, ss, ms * 1000, tzinfo=dt.timezone.utc)


STORE_SCHEMA = ("day date, ts timestamp, event string, platform string, visitor_id string, session_id string, "
                "member_id string, url string, referrer string, browser string, browser_version string, "
                "country string, province string, city string")


def store(spark, rows):
    full = []
    for r in rows:
        base = dict(day=DAY, ts=None, event="e_pv", platform="website", visitor_id="v1", session_id="s1",
                    member_id=None, url="http://x/1", referrer=None, browser=None, browser_version=None,
                    country="中国", province="广东省", city="深圳市")
        base.update(r)
        full.append(base)
    return spark.createDataFrame(full, STORE_SCHEMA)


def test_request_params_last_wins_and_drops_bad_pairs(spark):
    # A made-up beacon line with repeated, blank, undecodable and '='-holding values.
    line = "1.2.3.4^A1709600000.123^Ahost^A/t.gif?a=1&a=2&b=&c&d=x%3Dy&e=%zz&f=p=q&g=%FF&h=a+b&en=e_l"
    df = spark.createDataFrame([(DAY, line)], "log_date date, line string")
    row = parse_lines(df).first()
    assert row["params"] == {"a": "2", "d": "x=y", "f": "p=q", "h": "a b", "en": "e_l"}
    assert row["server_ms"] == 1709600000123
    assert row["reason"] == "accepted"


@pytest.mark.parametrize("line,reason", [
    ("", "malformed"), ("   ", "malformed"), ("a^Ab^Ac", "malformed"), ("a^Ab^Ac^A/t.gif", "malformed"),
    ("a^Axx^Ac^A/t.gif?en=e_l", "bad_time"), ("a^A1.5^Ac^A/t.gif?en=e_zz", "bad_event"),
    ("a^A1.5^Ac^A/t.gif?en=E_L", "bad_event"), ("a^A1.5^Ac^A/t.gif?ip=9.9.9.9&s_time=1&en=e_pv", "accepted"),
])
def test_validation_reasons(spark, line, reason):
    df = spark.createDataFrame([(DAY, line)], "log_date date, line string")
    assert parse_lines(df).first()["reason"] == reason


def test_session_spans_per_group_and_hour(spark):
    df = store(spark, [
        dict(session_id="s1", ts=ts(10, 59, 59, 0)), dict(session_id="s1", ts=ts(11, 0, 0, 200)),
        dict(session_id="s2", ts=ts(11, 0, 0, 0)), dict(session_id=" s2 ", ts=ts(11, 0, 0, 300)),
    ])
    day = {r["platform"]: (r["sessions"], r["session_length_s"]) for r in web_kpis.session_stats(df).collect()}
    assert day == {"website": (2, 2), "all": (2, 2)}
    hourly = {r["platform"]: r for r in web_kpis.hourly_session_length(df).collect()}
    assert hourly["all"]["h10"] == 0 and hourly["all"]["h11"] == 1
    counts = {r["platform"]: r for r in web_kpis.hourly_sessions(df).collect()}
    assert counts["all"]["h10"] == 1 and counts["all"]["h11"] == 2


def test_view_depth_buckets_and_all_is_sum(spark):
    rows = []
    for i, n in enumerate([4, 5, 9, 10, 29, 30, 59, 60]):
        rows += [dict(visitor_id=f"v{i}", ts=ts(1, 0, k)) for k in range(n)]
    rows += [dict(visitor_id="two", platform="ios", ts=ts(2, 0, 0)), dict(visitor_id="two", platform="android", ts=ts(2, 0, 1))]
    out = {r["platform"]: r.asDict() for r in web_kpis.view_depth(store(spark, rows), "visitor_id").collect()}
    w = out["website"]
    assert (w["pv4"], w["pv5_10"], w["pv10_30"], w["pv30_60"], w["pv60_plus"]) == (1, 2, 2, 2, 1)
    assert out["all"]["pv1"] == 2


def test_location_bounces_inside_each_group(spark):
    df = store(spark, [dict(city="深圳市", ts=ts(1, 0, 0)), dict(city="广州市", ts=ts(1, 0, 5))])
    out = {(r["platform"], r["province"], r["city"]): r["bounces"] for r in web_kpis.location_stats(df).collect()}
    assert out[("website", "广东省", "深圳市")] == 1
    assert out[("website", "广东省", "广州市")] == 1
    assert out[("website", "广东省", "all")] == 0


def test_inbound_bounce_rule(spark):
    rules = spark.createDataFrame([(1, "all", -1), (2, "other", -1), (3, "a.test", 0), (4, "b.test", 0)],
                                  "rule_id long, url string, rule_type int")
    seqs = {"s1": ["a.test"], "s2": ["a.test", "www.shopdemo.test"], "s3": ["a.test", "b.test"], "s4": ["m.shopdemo.test"]}
    rows = [dict(session_id=s, referrer=f"http://{h}/x", ts=ts(3, 0, i)) for s, hosts in seqs.items() for i, h in enumerate(hosts)]
    out = {r["source_id"]: r["bounces"] for r in web_kpis.inbound_bounces(store(spark, rows), rules).collect()
           if r["platform"] == "website"}
    assert out == {3: 2, 4: 1, 1: 2}


def test_inbound_bounces_stitch_across_buckets(spark):
    rules = spark.createDataFrame([(3, "a.test", 0)], "rule_id long, url string, rule_type int")
    rows = [dict(session_id="s", referrer="http://a.test/", ts=ts(3, 0, 59)),
            dict(session_id="s", referrer="http://www.shopdemo.test/", ts=ts(3, 1, 0))]
    out = {r["source_id"]: r["bounces"] for r in web_kpis.inbound_bounces(store(spark, rows), rules).collect()
           if r["platform"] == "all"}
    assert out == {3: 0, 1: 0}


@pytest.mark.parametrize("text,expected", [
    ("广东省深圳市", ("中国", "广东省", "深圳市")), ("北京市海淀区", ("中国", "北京市", "海淀区")),
    ("美国", ("unknown", "unknown", "unknown")), ("局域网", ("中国", "上海市", "unknown")),
    ("内蒙古包头市", ("中国", "内蒙古自治区", "包头市")), ("广西南宁市", ("中国", "广西", "南宁市")),
    ("上海市崇明县", ("中国", "上海市", "崇明县")), ("香港", ("中国", "香港特别行政区", "unknown")),
    ("湖北省", ("中国", "湖北省", "unknown")), ("省外", ("unknown", "unknown", "unknown")),
])
def test_region_rules(spark, text, expected):
    row = spark.createDataFrame([(text,)], "location string").select(split_location(F.col("location")).alias("r")).first()["r"]
    assert tuple(row) == expected


def test_call_totals_credit_both_parties(spark):
    # Made-up phone numbers: A calls B on 31 January (delivered twice); B calls A on 1 February.
    msgs = spark.createDataFrame([(1, "13600000001\t13700000002\t20240131235900\t0054"),
                                  (2, "13600000001\t13700000002\t20240131235900\t0054\t"),
                                  (3, "13700000002\t13600000001\t20240201000500\t0006"),
                                  (4, ""), (5, "1\t2\t20240230101010\t0001"), (6, "1\t2\t2024-01-01\t1")],
                                 "msg_offset long, value string")
    loaded = calls.load_calls(msgs)
    assert loaded.count() == 2
    totals = {(r["phone"], r["period"]): (r["calls"], r["duration_s"]) for r in calls.call_totals(calls.mirror_calls(loaded)).collect()}
    for phone in ("13600000001", "13700000002"):
        assert totals[(phone, "202401")] == (1, 54)
        assert totals[(phone, "202402")] == (1, 6)
        assert totals[(phone, "2024")] == (2, 60)
    reasons = {r["msg_offset"]: r["reason"] for r in calls.rejected_calls(msgs).collect()}
    assert reasons == {4: "empty", 5: "bad_time", 6: "bad_time"}


def test_word_count_modes(spark):
    docs = spark.createDataFrame([(1, "a  b \r\nc")], "doc_id long, text string")
    space = {r["word"]: r["count"] for r in batch.word_count(docs, "space").collect()}
    white = {r["word"]: r["count"] for r in batch.word_count(docs, "whitespace").collect()}
    assert space == {"a": 1, "": 1, "b": 1, "c": 1}
    assert white == {"a": 1, "b": 1, "c": 1}


def test_cooccurrence_example(spark):
    ratings = spark.createDataFrame([(1, 10), (1, 11), (2, 10), (2, 11), (2, 12), (3, 10)], "user_id long, product_id long")
    sims = {(r["product_id"], r["other_id"]): r["sim"] for r in recommend.cooccurrence_similarity(ratings).collect()}
    assert math.isclose(sims[(10, 11)], 0.816497, rel_tol=1e-5)
    assert math.isclose(sims[(10, 12)], 0.577350, rel_tol=1e-5)
    assert math.isclose(sims[(11, 12)], 0.707107, rel_tol=1e-5)


@pytest.mark.parametrize("min_sim,expected", [(0.4, 2.701030), (0.7, 4.0)])
def test_score_candidates_example(spark, min_sim, expected):
    cands = spark.createDataFrame([(1, 1, 100, 0.9)], "user_id long, rank int, product_id long, sim double")
    recent = spark.createDataFrame([(1, 1, 1, 5.0, 0), (1, 2, 2, 4.0, 0), (1, 3, 3, 2.0, 0)],
                                   "user_id long, position int, product_id long, score double, rated_at long")
    sims = spark.createDataFrame([(100, 1, 0.8), (100, 2, 0.5), (100, 3, 0.6)], "product_id long, other_id long, sim double")
    row = recommend.score_candidates(cands, recent, sims, min_sim).first()
    assert math.isclose(row["score"], expected, rel_tol=1e-5)


def test_top_traffic_keeps_ties(spark):
    totals = spark.createDataFrame([("b", 1, 1, 5), ("a", 2, 3, 5), ("c", 0, 1, 1)],
                                   "phone string, up_bytes long, down_bytes long, total_bytes long")
    out = [(r["rank"], r["phone"]) for r in batch.top_traffic(totals, 2).orderBy("rank").collect()]
    assert out == [(1, "a"), (2, "b")]


def test_blank_parameters_in_per_line_jobs(spark):
    from trailmetrics.operators import tracking
    # Made-up beacon lines: a blank visitor (encoded space) and a blank agent.
    lines = spark.createDataFrame([
        (DAY, "1.2.3.4^A1709600000.000^Ah^A/t.gif?en=e_l&u_ud=%20&b_iev=%20"),
        (DAY, "1.2.3.4^A1709600000.000^Ah^A/t.gif?en=e_l"),
    ], "log_date date, line string")
    accepted = tracking.accepted_lines(tracking.parsed_lines(lines))
    keys = sorted((r["visitor_id"] or "<null>", r["copies"]) for r in tracking.dedupe_events(accepted).collect())
    assert keys == [(" ", 1), ("<null>", 1)]
    ua = {r["visitor_id"]: r for r in tracking.enrich_user_agent(accepted).collect()}
    assert ua[" "]["user_agent"] == " " and ua[" "]["browser"] is None and ua[" "]["os"] is None


@pytest.mark.parametrize("line,reason", [
    ("", "malformed"), ("a^A1.5^Ac^A/t.gif?en=e_l&en=%zz", "accepted"), ("a^A1.5^Ac^A/t.gif?en=e_zz&en=e_l", "accepted"),
    ("a^A1.5^Ac^A/t.gif?en=e_l&en=e_zz", "bad_event"), ("a^A1.5^Ac^A/t.gif?en=", "bad_event"),
    ("a^A1.5^Ac^A/t.gif?xen=e_l", "bad_event"), ("a^Ax^Ac^A/t.gif?en=e_l", "bad_time"),
])
def test_reason_only_pass_agrees_with_full_parse(spark, line, reason):
    from trailmetrics.sources.tracking import line_reasons
    df = spark.createDataFrame([(DAY, line)], "log_date date, line string")
    assert line_reasons(df).first()["reason"] == reason == parse_lines(df).first()["reason"]


@pytest.mark.parametrize("line,sure", [
    ("1.2.3.4^A1709600000.123^Ahost^A/t.gif?en=e_l&a=%zz", True), ("1.2.3.4^A1709600000^Ahost^A/t.gif?a=b?c&en=e_pv", True),
    ("a^A1.5^Ac^A/t.gif?a=1?en=e_l", False), ("a^A1.5^Ac^A/t.gif?en=e_l&en=e_zz", False), ("a^A1.5^Ac^A/t.gif?en=e_l^Ad", False),
    ("a^Ax^Ac^A/t.gif?en=e_l", False), ("a^A1.5^Ac?en=e_l&^A/t.gif", False), ("a^A999999999999999^Ac^A/t.gif?en=e_l", False),
])
def test_surely_accepted_lines_need_no_second_look(spark, line, sure):
    from trailmetrics.sources.tracking import surely_accepted, with_storage_reason
    df = spark.createDataFrame([(DAY, line)], "log_date date, line string")
    row = with_storage_reason(parse_lines(df)).select("reason", surely_accepted(F.col("line")).alias("sure")).first()
    assert row["sure"] == sure and (row["reason"] == "accepted" or not sure)


def test_values_with_control_characters_are_kept_whole(spark):
    # Made-up beacon lines whose values hold the sign that joins values while they are decoded.
    lines = [(DAY, f"1.2.3.4^A1709600000^Ahost^A/t.gif?a=1{sign}2&b=%E4%BD%A0&en=e_l") for sign in ("%01", "\x01")]
    rows = parse_lines(spark.createDataFrame(lines, "log_date date, line string")).collect()
    assert [row["params"] for row in rows] == [{"a": "1\x012", "b": "你", "en": "e_l"}] * 2


def test_referrer_hosts_are_gathered_once(spark):
    from trailmetrics.operators.referrers import classify_referrers
    events = spark.range(40).select(F.concat(F.lit("http://h"), "id", F.lit(".test/")).alias("referrer"))
    rules = spark.createDataFrame([(3, "h1.test", 0), (4, "h2", 0)], "rule_id long, url string, rule_type int")
    found = classify_referrers(events, rules)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Range (0, 40") == 1
    assert found.where("source_id = 3").count() == 1 and found.where("source_id = 4").count() == 11
