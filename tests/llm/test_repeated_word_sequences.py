from collections import Counter

import pytest

from trailmetrics.llm import repeated_word_sequences

from .conftest import ODD_ROWS, table, varied


def without_repeats(rows: list[tuple], window: int) -> Counter:
    texts = [(i, (text or "").encode().split()) for i, text in rows]
    counts = Counter(tuple(words[p:p + window]) for _, words in texts for p in range(len(words) - window + 1))
    out = Counter()
    for i, words in texts:
        covered = set()
        for p in range(len(words) - window + 1):
            if counts[tuple(words[p:p + window])] > 1:
                covered.update(range(p, p + window))
        out[i, len(words), len(covered), b" ".join(w for k, w in enumerate(words) if k not in covered).decode()] += 1
    return out


def texts_with_repeats() -> list[tuple]:
    passage = varied(77, 60)
    rows = [(i, f"{varied(i, 90)}\n{passage} {varied(i + 50, 40)}") for i in range(12)]
    rows += [(20 + i, f"{varied(200 + i, 30)} {' '.join(passage.split()[i:i + 34 + i % 3])} {varied(300 + i, 30)}") for i in range(20)]
    rows += [(50, "a " * 36), (51, "a b " * 50), (52, "c " * 35), (53, " ".join(passage.split()[:34])), (54, varied(1, 90) + " " + varied(1, 90)),
             (55, None), (56, "é " * 80), (57, varied(3, 90)), (57, varied(3, 90)), (58, varied(3, 90))]
    return rows


@pytest.mark.parametrize("group_suffixes", [20_000, 2])  # the second splits most groups by longer prefixes
def test_sequences_equal_brute_force(spark, monkeypatch, group_suffixes):
    monkeypatch.setattr(repeated_word_sequences, "GROUP_SUFFIXES", group_suffixes)
    rows = texts_with_repeats()
    for window, prefix in ((35, 10), (12, 5)):
        cut = repeated_word_sequences.remove_repeated_sequences(table(spark, rows), window=window, prefix=prefix)
        assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept) for r in cut.collect()) == without_repeats(rows, window)


def test_odd_rows(odd_docs, no_docs):
    got = Counter((r.doc_id, r.n_words, r.n_removed) for r in repeated_word_sequences.remove_repeated_sequences(odd_docs).collect())
    expected = Counter((i, n, removed) for i, n, removed, _ in without_repeats([row[:2] for row in ODD_ROWS], 35).elements())
    assert got == expected
    assert repeated_word_sequences.remove_repeated_sequences(no_docs).count() == 0
