"""Ids of any size, users with very many ratings, and published lists."""

import math
from collections import Counter

import numpy as np
import pytest

from trailmetrics.operators import recommend


def test_dense_ids_number_every_value_once(spark):
    ids = [-(2**63), 2**63 - 1, -5, 0, 7, 2**31, *range(10**12, 10**12 + 500)]
    codes = {r.id: r.code for r in recommend.dense_ids(spark.createDataFrame([(i,) for i in ids * 2] + [(None,)], "user_id bigint").repartition(7)).collect()}
    assert sorted(codes) == sorted(ids)
    assert sorted(codes.values()) == list(range(len(ids)))
    assert recommend.dense_ids(spark.createDataFrame([], "user_id bigint")).count() == 0


def test_factors_of_negative_and_very_large_ids(spark):
    users, products = [-3, 2**40, 2**62, 5], [-(2**50), 2**31, 9]
    rows = [(u, p, 1.0 + (i + j) % 5) for i, u in enumerate(users) for j, p in enumerate(products) if (i, j) != (0, 0)]
    ratings = spark.createDataFrame(rows, "user_id bigint, product_id bigint, score double")
    trained = recommend.train_als(ratings, *(recommend.dense_ids(ratings.select(c)) for c in ("user_id", "product_id")))
    factors = {(r.kind, r.id): r.factors for r in recommend.als_factors(trained).collect()}
    assert factors.keys() == {("user", u) for u in users} | {("product", p) for p in products}
    recs = recommend.als_user_recommendations(trained).collect()
    assert {r.owner_id for r in recs} <= set(users) and {r.product_id for r in recs} <= set(products)
    for r in recs:
        assert r.score == pytest.approx(sum(a * b for a, b in zip(factors["user", r.owner_id], factors["product", r.product_id])))


def test_cooccurrence_of_heavy_users_is_dealt_without_change(spark, monkeypatch):
    rows = [(1, p) for p in range(60)] + [(1, 3)] * 2 + [(u, (u * 7 + k * k) % 60) for u in range(2, 30) for k in range(5)]
    per_user: dict[int, Counter] = {}
    for user, product in rows:
        per_user.setdefault(user, Counter())[product] += 1
    n, co = Counter(p for _, p in rows), Counter()
    for held in per_user.values():
        co.update({(a, b): x * y for a, x in held.items() for b, y in held.items() if a != b})
    expected = set()
    for a in n:
        near = sorted((-round(c / math.sqrt(n[a] * n[b]), 9), b, c) for (x, b), c in co.items() if x == a)[:10]
        expected |= {(a, rank + 1, b, c, -sim) for rank, (sim, b, c) in enumerate(near)}
    ratings = spark.createDataFrame(rows, "user_id bigint, product_id bigint")
    for chunk in (2000, 7):
        monkeypatch.setattr(recommend, "CHUNK_PRODUCTS", chunk)
        got = {(r.product_id, r["rank"], r.other_id, r.co, round(r.sim, 9)) for r in recommend.cooccurrence_similarity(ratings).collect()}
        assert got == expected


def test_neighbours_in_tight_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(recommend, "LISTED_PER_TASK", 30)
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(12, 8))[draw.integers(0, 12, 600)] + draw.normal(scale=0.1, size=(600, 8))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    unit = spark.createDataFrame([(i - 300, v.tolist()) for i, v in enumerate(vectors)], "id bigint, unit array<double>")
    listed = spark.createDataFrame([(i - 300,) for i in range(0, 600, 7)] * 2 + [(10_000,)], "product_id bigint")
    sims = vectors @ vectors.T
    expected = {(i - 300, j - 300) for i in range(0, 600, 7) for j in range(600) if i != j and sims[i, j] > 0.9}
    got = recommend.neighbours_of(listed, unit, 0.9, group_items=10).collect()
    assert len(got) == len(expected) and {(r.product_id, r.other_id) for r in got} == expected
    assert recommend.neighbours_of(listed, unit.limit(0)).count() == 0


def test_backtest_equals_a_plain_reading(spark, monkeypatch):
    """Small slices and blocks, so the factor lists come from several tasks."""
    monkeypatch.setattr(recommend, "SLICE_USERS", 4)
    monkeypatch.setattr(recommend, "BLOCK_PRODUCTS", 7)
    draw = np.random.default_rng(2)
    day, n = 86_400, 3
    rows = [(int(draw.integers(0, 15)), int(draw.zipf(1.4) % 30), float(draw.integers(1, 6)), int(draw.integers(0, 90)) * day) for _ in range(260)]
    ratings = spark.createDataFrame(rows, "user_id bigint, product_id bigint, score double, rated_at bigint")
    last = max(r[3] for r in rows)
    training, test = [r for r in rows if r[3] <= last - 30 * day], [r for r in rows if r[3] > last - 30 * day]
    seen: dict[int, set] = {}
    for u, p, *_ in training:
        seen.setdefault(u, set()).add(p)
    targets = {(u, p) for u, p, *_ in test if u in seen and p not in seen[u]}
    users = {u for u, _ in targets}
    popular = Counter(p for _, p, *_ in training)
    given = {(u, p) for u in users for p in sorted(popular.keys() - seen[u], key=lambda p: (-popular[p], p))[:n]}
    pairs = recommend.cooccurrence_similarity(spark.createDataFrame([r[:2] for r in training], "user_id bigint, product_id bigint")).collect()
    cf = set()
    for u in users:
        score = Counter()
        for r in pairs:
            if r.product_id in seen[u] and r.other_id not in seen[u]:
                score[r.other_id] += r.sim
        cf |= {(u, p) for p in sorted(score, key=lambda p: (-round(score[p], 9), p))[:n]}
    got = {r.method: r for r in recommend.backtest(ratings, 30, n).collect()}
    assert got.keys() == {"popular", "item_cf", "factors"}
    for name, expected in (("popular", given), ("item_cf", cf)):
        r = got[name]
        assert (r.users, r.targets, r.recommended, r.hits) == (len(users), len(targets), len(expected), len(expected & targets))
        assert r.precision == pytest.approx(r.hits / r.recommended) and r.recall == pytest.approx(r.hits / r.targets)
    assert 0 < got["factors"].recommended <= n * len(users)
    nothing = recommend.backtest(ratings.limit(0)).collect()
    assert {(r.users, r.targets, r.recommended, r.precision, r.recall) for r in nothing} == {(0, 0, 0, None, None)} and len(nothing) == 3


def test_factor_lists_leave_out_rated_products(spark, monkeypatch):
    monkeypatch.setattr(recommend, "BLOCK_PRODUCTS", 3)
    rows = [(u, p, 5.0) for u in range(6) for p in range(12) if (u + p) % 3]
    ratings = spark.createDataFrame(rows, "user_id bigint, product_id bigint, score double")
    got = recommend.unseen_by_factors(ratings.select("user_id").distinct(), ratings, 20).collect()
    assert {(r.user_id, r.product_id) for r in got} <= {(u, p) for u in range(6) for p in range(12)} - {r[:2] for r in rows}
    assert len(got) == len({(r.user_id, r.product_id) for r in got}) > 0


def test_cooccurrence_never_makes_rows_of_pairs(spark, monkeypatch):
    """One user rated everything, so every pair of products is co-rated and most are equally similar."""
    monkeypatch.setattr(recommend, "CHUNK_PRODUCTS", 100)
    monkeypatch.setattr(recommend, "STRIP_ENTRIES", 3)
    rows = [(1, p) for p in range(300)] + [(u, p) for u in range(2, 40) for p in (u, 2 * u, 299 - u)] + [(None, 5)]
    near = recommend.cooccurrence_similarity(spark.createDataFrame(rows, "user_id bigint, product_id bigint"), 4)
    assert "Join" not in near._jdf.queryExecution().executedPlan().toString()
    n, held, co = Counter(p for _, p in rows), {}, Counter()
    for user, product in rows:
        if user:
            held.setdefault(user, Counter())[product] += 1
    for c in held.values():
        co.update({(a, b): c[a] * c[b] for a in c for b in c if a != b})
    best = {a: sorted((-co[a, b] / math.sqrt(n[a] * n[b]), b) for b in range(300) if a != b)[:4] for a in range(300)}
    assert {(r.product_id, r["rank"], r.other_id, -r.sim) for r in near.collect()} == {(a, i, b, sim) for a, top in best.items() for i, (sim, b) in enumerate(top, 1)}


def test_neighbours_beyond_those_needed_are_left_out(spark):
    draw = np.random.default_rng(8)
    vectors = draw.normal(size=(400, 3)) + 3
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    unit = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id bigint, unit array<double>")
    history = spark.createDataFrame([(1, 7), (1, 8), (1, 8), (2, 7), (3, 9)], "user_id bigint, product_id bigint")
    triggers = spark.createDataFrame([(1, 7), (2, 7), (3, 9)], "user_id bigint, product_id bigint")
    needed = recommend.needed_neighbours(triggers, history, 5)
    assert {tuple(r) for r in needed.collect()} == {(7, 7), (9, 6)}
    near = recommend.neighbours_of(needed, unit, 0.4, group_items=100).collect()
    assert len(near) <= 4 * 2 * (7 + 6)
    for product, most in ((7, 7), (9, 6)):
        best = sorted((r for r in near if r.product_id == product), key=lambda r: -r.sim)[:most]
        assert [r.other_id for r in best] == [i for i in np.argsort(-(vectors @ vectors[product])) if i != product][:most]


def test_best_pairs_of_blocks_hold_the_best_of_all(spark, monkeypatch):
    monkeypatch.setattr(recommend, "ITEMS_PER_BLOCK", 40)
    rows = [(p, f"t{t}", 1.0 + t % 3) for p in range(150) for t in {p % 5, p % 7 + 5, p % 2 + 12}]
    tags = spark.createDataFrame(rows, "product_id bigint, term string, weight double")
    every, best = (recommend.content_item_similarity(tags, 0.4, most, 0.3) for most in (None, 3))
    lists = [{tuple(r) for r in recommend.hybrid({"content": pairs}, 3).collect()} for pairs in (every, best)]
    assert lists[0] == lists[1] and len(lists[0]) == 450
    assert best.count() <= 150 * 3 * 4 < every.count()


def test_best_neighbours_do_not_multiply_with_the_groups_searched(spark):
    vectors = np.random.default_rng(3).normal(size=(3000, 3)) + 2
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    unit = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id bigint, unit array<double>")
    needed = spark.createDataFrame([(i, 4 + i % 2) for i in range(20)], "product_id bigint, most bigint")
    near = recommend.neighbours_of(needed, unit, 0.4).collect()
    assert len(near) <= 20 * 5
    for product in range(20):
        best = sorted((r for r in near if r.product_id == product), key=lambda r: -r.sim)[:4 + product % 2]
        assert [r.other_id for r in best] == [i for i in np.argsort(-(vectors @ vectors[product])) if i != product][:4 + product % 2]


def test_best_of_long_rows_equal_a_full_sort():
    """Rows of many runs of columns, with ties for the last places, few positive values and a rest behind the last whole run."""
    draw = np.random.default_rng(4)
    sims = np.vstack([draw.random((5, 2000)), draw.integers(0, 4, (5, 2000)) / 4, (draw.random((5, 2000)) > 0.998) * 0.5, np.zeros((1, 2000))])
    for k in (1, 7, 14, 40, 1999, 2000, 3000):
        expected = [(i, j) for i, row in enumerate(sims) for j in sorted(np.argsort(-row, kind="stable")[:k]) if row[j] > 0]
        assert list(zip(*(x.tolist() for x in recommend._best_of_rows(sims, k)))) == expected
