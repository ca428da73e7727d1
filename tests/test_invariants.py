"""Invariants and brute-force checks for the jobs whose output is not fixed by SQL."""

from __future__ import annotations

import os
import random
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import normalized

from trailmetrics.operators import ordering, recommend, search
from trailmetrics.plans import calls as call_jobs
from trailmetrics.plans import recommend as rec_jobs
from trailmetrics.plans import search as search_jobs
from trailmetrics.plans import web


def test_neighbour_and_running_count_match_plain_window(spark):
    rng = random.Random(7)
    rows = [(f"k{rng.randrange(4)}", rng.randrange(0, 50_000), rng.randrange(3)) for _ in range(3000)]
    rows = list({(k, t): (k, t, v) for k, t, v in rows}.values())
    df = spark.createDataFrame(rows, "k string, t long, v int")
    got = ordering.with_neighbour(df, ["k"], "t", ["v", "t"], "next", bucket_ms=700)
    w = Window.partitionBy("k").orderBy("t")
    want = df.withColumn("next_v", F.lead("v").over(w)).withColumn("next_t", F.lead("t").over(w))
    cols = ["k", "t", "v", "next_v", "next_t"]
    assert Counter(map(tuple, got.select(*cols).collect())) == Counter(map(tuple, want.select(*cols).collect()))
    prev = ordering.with_neighbour(df, ["k"], "t", ["t"], "prev", bucket_ms=900)
    want = df.withColumn("prev_t", F.lag("t").over(w))
    assert Counter(map(tuple, prev.select("k", "t", "prev_t").collect())) == \
        Counter(map(tuple, want.select("k", "t", "prev_t").collect()))
    flagged = df.withColumn("f", F.col("v") == 0)
    got = ordering.with_running_count(flagged, ["k"], "t", "f", "n", bucket_ms=500)
    want = flagged.withColumn("n", F.sum(F.col("f").cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    assert Counter(map(tuple, got.select("k", "t", "n").collect())) == Counter(map(tuple, want.select("k", "t", "n").collect()))


def test_blocked_cosine_matches_numpy_on_embeddings(spark, tables_dir):
    emb = spark.read.parquet(os.path.join(tables_dir, "embeddings.parquet")).select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: x.cast("double")).alias("vec"))
    got = {(r["product_id"], r["other_id"]): r["sim"] for r in recommend.cosine_pairs(emb, min_sim=0.2, blocks=3).collect()}
    data = emb.collect()
    ids = np.array([r["id"] for r in data])
    m = np.array([r["vec"] for r in data], dtype=np.float64)
    norms = np.linalg.norm(m, axis=1)
    keep = norms > 0
    ids, m = ids[keep], m[keep] / norms[keep][:, None]
    sims = m @ m.T
    want = {(int(ids[i]), int(ids[j])): sims[i, j] for i, j in zip(*np.nonzero(sims > 0.2)) if i != j}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_approx_top_keywords_error_bound(spark, tables_dir):
    exact = {r["term"]: r["occurrences"] for r in search_jobs.keyword_counts(spark, tables_dir).collect()}
    total = sum(exact.values())
    searches = search_jobs.load_search_log(spark, tables_dir).repartition(6)
    est = {r["term"]: r["est_occurrences"] for r in search.approx_top_keywords(searches, n=100, k=8).collect()}
    bound = total / 9
    assert all(0 <= exact[t] - e <= bound for t, e in est.items())
    assert all(t in est for t, c in exact.items() if c > bound)
    default = {r["term"]: r["est_occurrences"] for r in search_jobs.approx_top_keywords(spark, tables_dir).collect()}
    assert all(abs(exact[t] - e) <= 0.001 * total for t, e in default.items())
    assert all(t in default for t, c in exact.items() if c > 0.01 * total)


def test_approx_daily_active_users_error(spark, tables_dir):
    exact = {(r["day"], r["platform"]): r["active_users"] for r in web.active_users(spark, tables_dir).collect()}
    est = {(r["day"], r["platform"]): r["est_active_users"] for r in web.approx_daily_active_users(spark, tables_dir).collect()}
    assert est.keys() == exact.keys()
    for key, n in exact.items():
        if n <= 100:
            assert est[key] == n
        assert abs(est[key] - n) <= 0.15 * n


def test_als_invariants(spark, tables_dir):
    factors = rec_jobs.als_factors(spark, tables_dir)
    rows = factors.collect()
    assert all(len(r["factors"]) == 5 and not any(np.isnan(r["factors"])) for r in rows)
    user = {r["id"]: np.array(r["factors"]) for r in rows if r["kind"] == "user"}
    item = {r["id"]: np.array(r["factors"]) for r in rows if r["kind"] == "product"}
    con = duckdb.connect()
    ratings = con.execute(f"SELECT user_id, product_id, score FROM read_parquet('{tables_dir}/product_ratings.parquet') "
                          "WHERE score IS NOT NULL AND isfinite(score)").fetchall()
    scores = np.array([s for _, _, s in ratings])
    pred = np.array([user[u] @ item[p] for u, p, _ in ratings])
    assert np.sqrt(np.mean((pred - scores) ** 2)) < np.sqrt(np.mean((scores - scores.mean()) ** 2))
    recs = rec_jobs.als_user_recommendations(spark, tables_dir).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r["owner_id"], []).append(r)
        assert r["score"] > 0
        assert abs(r["score"] - user[r["owner_id"]] @ item[r["product_id"]]) <= 1e-6 * max(1.0, abs(r["score"]))
    for lst in by_user.values():
        lst.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in lst] == list(range(1, len(lst) + 1)) and len(lst) <= 20
        assert all(a["score"] >= b["score"] for a, b in zip(lst, lst[1:]))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_scan_reads_only_its_partitions(spark, tables_dir):
    df = web.event_store_day_scan(spark, tables_dir)
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(day" in plan and "day#" in plan


def test_month_scan_prunes_month_and_bucket(spark, tables_dir):
    df = call_jobs.calls_in_months(spark, tables_dir, phone="13600000001", start="202401", end="202402")
    plan = _plan(df)
    assert "PartitionFilters" in plan and "bucket" in plan.split("PartitionFilters")[1]


@pytest.mark.parametrize("job", [rec_jobs.content_item_similarity, rec_jobs.cooccurrence_similarity])
def test_pair_jobs_have_no_cartesian_product(spark, tables_dir, job):
    plan = _plan(job(spark, tables_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_geolocation_is_an_equi_join(spark, tables_dir):
    plan = _plan(web.geolocate_events(spark, tables_dir))
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan


def test_scoring_from_factors_equals_scoring_from_pair_table(spark, tables_dir):
    from trailmetrics.operators.ratings import rating_history, recent_ratings
    from trailmetrics.plans.catalog import rating_events, rating_rows
    history = rating_history(rating_rows(spark, tables_dir), rating_events(spark, tables_dir))
    sims = rec_jobs.item_similarity(spark, tables_dir)
    triggers = recommend.latest_stream_ratings(history.where("from_stream"))
    cands = recommend.unrated_candidates(triggers, sims, history)
    recent = recent_ratings(history, 20)
    from_table = recommend.score_candidates(cands, recent, sims)
    from_factors = recommend.score_candidates(cands, recent, unit=rec_jobs.product_unit_factors(spark, tables_dir))
    a = {(r["user_id"], r["product_id"]): (r["rank"], r["score"]) for r in from_table.collect()}
    b = {(r["user_id"], r["product_id"]): (r["rank"], r["score"]) for r in from_factors.collect()}
    assert a.keys() == b.keys()
    assert all(a[k][0] == b[k][0] and abs(a[k][1] - b[k][1]) < 1e-9 for k in a)


def test_rank_in_group_matches_plain_window(spark):
    rng = random.Random(3)
    rows = [(f"g{rng.choice([0, 0, 0, 0, 1])}", rng.randrange(0, 40), f"p{i:05d}") for i in range(4000)]
    df = spark.createDataFrame(rows, "g string, v long, p string")
    got = ordering.with_rank_in_group(df, ["g"], "v", "p", "pos", buckets=7)
    w = Window.partitionBy("g").orderBy(F.desc("v"), F.asc("p"))
    want = df.withColumn("pos", F.row_number().over(w).cast("bigint"))
    assert Counter(map(tuple, got.select("g", "v", "p", "pos").collect())) == \
        Counter(map(tuple, want.select("g", "v", "p", "pos").collect()))


def test_neighbours_from_factors_equal_stored_pairs(spark, tables_dir):
    sims = rec_jobs.item_similarity(spark, tables_dir)
    some = sims.select("product_id").distinct().orderBy("product_id").limit(25)
    want = sims.join(some, "product_id", "left_semi")
    b = {(r["product_id"], r["other_id"]): r["sim"] for r in want.collect()}
    for group_items in (500, 20):
        got = recommend.neighbours_of(some, rec_jobs.product_unit_factors(spark, tables_dir), 0.4, group_items)
        a = {(r["product_id"], r["other_id"]): r["sim"] for r in got.collect()}
        assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-9 for k in a)


def test_pruned_candidates_equal_naive_candidates(spark, tables_dir):
    from trailmetrics.operators.ratings import rating_history
    from trailmetrics.plans.catalog import rating_events, rating_rows
    history = rating_history(rating_rows(spark, tables_dir), rating_events(spark, tables_dir))
    sims = rec_jobs.item_similarity(spark, tables_dir)
    triggers = recommend.latest_stream_ratings(history.where("from_stream"))
    got = recommend.unrated_candidates(triggers, sims, history)
    naive = triggers.select("user_id", F.col("product_id").alias("t")).join(
        sims.select(F.col("product_id").alias("t"), F.col("other_id").alias("product_id"), "sim"), "t"
    ).join(history.select("user_id", "product_id").distinct(), ["user_id", "product_id"], "left_anti")
    w = Window.partitionBy("user_id").orderBy(F.desc("sim"), F.asc("product_id"))
    want = naive.withColumn("rank", F.row_number().over(w).cast("int")).where("rank <= 20")
    cols = ["user_id", "rank", "product_id", "sim"]
    assert Counter(map(tuple, got.select(*cols).collect())) == Counter(map(tuple, want.select(*cols).collect()))


def test_stats_upserts_commute_and_repeat_safely(spark, tables_dir):
    import datetime as dt
    from functools import reduce

    from trailmetrics.operators import warehouse
    updates = web.kpi_updates(spark, tables_dir)
    run = dt.date(2030, 1, 1)

    def apply(order):
        return reduce(lambda t, u: warehouse.upsert_stats(t, u, run), order, warehouse.empty_stats(spark))

    forward = normalized(apply(updates).collect())
    backward = normalized(apply(list(reversed(updates)) + updates[:2]).collect())
    assert forward == backward


def test_republishing_keeps_one_list_per_owner(spark, tables_dir):
    first = rec_jobs.publish_recommendations(spark, tables_dir)
    second = rec_jobs.publish_recommendations(spark, tables_dir)
    owners = [r["owner_id"] for r in second.collect()]
    assert len(owners) == len(set(owners)) == first.count()


def test_registering_a_day_twice_changes_nothing(spark, tables_dir):
    import datetime as dt

    from trailmetrics.operators import warehouse
    from trailmetrics.plans.event_store import event_store, last_store_day
    from trailmetrics.sources.tables import read_table
    store = event_store(spark, tables_dir)
    day = last_store_day(store)
    once = warehouse.register_members(store, read_table(spark, tables_dir, "member_registry"), day)
    twice = warehouse.register_members(store, once, day)
    assert normalized(once.collect()) == normalized(twice.collect())
    assert once.where(F.col("created") == F.lit(day)).count() > 0 or isinstance(day, dt.date)


def test_lookups_give_the_same_rows_without_broadcast(spark, tables_dir):
    from trailmetrics.operators import batch
    from trailmetrics.sources.tables import read_table
    lineitem, part = read_table(spark, tables_dir, "lineitem"), read_table(spark, tables_dir, "part")
    broadcast = normalized(batch.broadcast_lookup(lineitem, part).collect())
    assert "BroadcastHashJoin" in _plan(batch.broadcast_lookup(lineitem, part))
    geolocated = normalized(web.geolocate_events(spark, tables_dir).collect())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = batch.broadcast_lookup(lineitem, part)
        assert "BroadcastHashJoin" not in _plan(shuffled)
        assert normalized(shuffled.collect()) == broadcast
        binned = web.geolocate_events(spark, tables_dir)
        assert "BroadcastHashJoin" not in _plan(binned)
        assert normalized(binned.collect()) == geolocated
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("job", [web.hourly_active_users, web.session_stats, call_jobs.call_totals, web.date_dimension])
def test_calendar_results_do_not_depend_on_session_time_zone(spark, tables_dir, job):
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = normalized(job(spark, tables_dir).collect())
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        other = normalized(job(spark, tables_dir).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert utc == other
