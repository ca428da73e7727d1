"""Item similarity over tags against a plain computation, with several blocks and vocabulary slices."""

import math
from collections import defaultdict

import pytest

from trailmetrics.operators import recommend
from trailmetrics.plans import recommend as jobs


def test_similar_items_equal_plain_cosines(spark, tables_dir, monkeypatch):
    monkeypatch.setattr(recommend, "ITEMS_PER_BLOCK", 150)
    weights = jobs.tag_tfidf(spark, tables_dir).where("product_id % 3 = 0")
    got = {(r["product_id"], r["other_id"]): r["sim"] for r in recommend.content_item_similarity(weights).collect()}
    vectors = defaultdict(dict)
    for r in weights.collect():
        vectors[r["product_id"]][r["term"]] = r["weight"]
    norm = {p: math.sqrt(sum(w * w for w in v.values())) for p, v in vectors.items()}
    want = {}
    for a, va in vectors.items():
        for b, vb in vectors.items():
            dot = sum(w * vb[t] for t, w in va.items() if t in vb)
            if a != b and dot and dot / (norm[a] * norm[b]) > 0.4:
                want[a, b] = dot / (norm[a] * norm[b])
    assert got == pytest.approx(want)


def test_vocabulary_larger_than_a_slice(spark):
    rows = [(p, f"t{p}-{k}", 1.0) for p in range(4) for k in range(900)] + [(p, "shared", 60.0) for p in (1, 3)]
    weights = spark.createDataFrame(rows, "product_id long, term string, weight double")
    got = {tuple(r)[:2]: r["sim"] for r in recommend.content_item_similarity(weights).collect()}
    assert got == pytest.approx({(1, 3): 0.8, (3, 1): 0.8})
