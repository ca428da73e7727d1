from collections import Counter

import pytest

from trailmetrics.llm import spelling_variants

from .conftest import table


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def grouped(words: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v)) for w in words if near[w]}
    form = {w: v for w, v in best.items() if words[v] >= 10 * words[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), words[form[w]] if w in form else None) for w, n in words.items()}


WORDS = {"kitchen": 50_000, "kitchens": 4_000, "kitchenss": 300, "kitchenssx": 20, "kitchenssxy": 2, "kitchne": 3, "kitche": 9, "kitcheñ": 6, "bitchen": 6, "bitcher": 6,
         "aaaaaaa": 100, "aaaaaaaa": 1000, "aaaaaaaaa": 1, "iaaaaaaa": 1000, "qaaaaaaa": 10, "éàüöäßñ": 70, "éàüöäßñø": 7, "àüöäßñø": 7, "÷÷÷÷÷÷÷": 5, "alone": 1, "": 4, "a": 40}


@pytest.mark.parametrize("symbols", [None, 2, 8])
def test_groups_equal_brute_force(spark, monkeypatch, symbols):
    if symbols:
        monkeypatch.setattr(spelling_variants, "symbols_for", lambda n: symbols)
    got = spelling_variants.group_variants(spark.createDataFrame([(w, n, "k", 1) for w, n in WORDS.items()], "word string, n bigint, near string, key int"))
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(WORDS)
    assert set(rows) == grouped(WORDS)


def test_words_of_texts(spark, odd_docs, no_docs):
    docs = table(spark, [(1, "Kitchen, KITCHEN's kitchen-table ÀÉÎtable"), (2, None), (3, "kitchen9kitchen"), (3, "")])
    words = Counter(r.word for r in spelling_variants.letter_runs(docs).collect())
    assert words == {"kitchen": 5, "s": 1, "table": 1, "ÀÉÎtable": 1}
    assert [tuple(r) for r in spelling_variants.vocabulary(spelling_variants.letter_runs(docs)).collect()] == [("kitchen", 5)]
    vocabulary = spelling_variants.vocabulary(spelling_variants.letter_runs(odd_docs))
    assert spelling_variants.group_variants(vocabulary).count() == vocabulary.count()
    assert spelling_variants.group_variants(spelling_variants.vocabulary(spelling_variants.letter_runs(no_docs))).count() == 0


def test_a_ratio_that_allows_circles_is_refused(spark):
    with pytest.raises(ValueError):
        spelling_variants.group_variants(spark.createDataFrame([("kitchen", 2)], "word string, n bigint"), ratio=1)
