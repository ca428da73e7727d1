from collections import Counter

import numpy as np

from trailmetrics.llm import near_duplicates, repeated_passages

from .conftest import ODD_ROWS, table, varied


def components(rows: list[tuple], size: int) -> dict[int, int]:
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def edited(text: str, at: int) -> str:
    words = text.split()
    words[at % len(words)] = f"edit{at}"
    return " ".join(words)


def test_components_equal_brute_force(spark):
    rows = [(i, varied(i, 80)) for i in range(30)] + [(100 + i, edited(varied(i % 3, 80), i)) for i in range(60)]
    rows += [(200, varied(1, 80).upper()), (201, varied(4, 80)[:200]), (202, "one"), (203, "ONE"), (204, "")]
    for size in (2, 5):
        got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(table(spark, rows), shingle_words=size).collect()}
        expected = components(rows, size)
        assert {i: r.component_id for i, r in got.items()} == expected
        assert all(r.kept == (expected[i] == i) for i, r in got.items())


def test_one_document_of_each_group_stays(spark, odd_docs, no_docs):
    rows = [(i, varied(i, 80)) for i in range(5)] + [(10 + i, edited(varied(2, 80), 9 * i)) for i in range(4)] + [(2, varied(2, 80))]
    docs = table(spark, rows)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 4]
    assert kept.columns == docs.columns
    groups = near_duplicates.near_duplicate_groups(odd_docs).collect()
    assert Counter(r.doc_id for r in groups) == Counter(r[0] for r in ODD_ROWS)
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


def without_repeats(rows: list[tuple], length: int) -> Counter:
    texts = [(i, (text or "").encode()) for i, text in rows]
    counts = Counter(data[p:p + length] for _, data in texts for p in range(len(data) - length + 1))
    out = Counter()
    for i, data in texts:
        covered = [False] * len(data)
        done = 0
        for p in range(len(data) - length + 1):
            if counts[data[p:p + length]] > 1:
                covered[max(p, done):p + length] = [True] * (p + length - max(p, done))
                done = p + length
        spans = sum(c and not (k and covered[k - 1]) for k, c in enumerate(covered))
        out[i, len(data), sum(covered), spans, bytes(b for b, c in zip(data, covered) if not c)] += 1
    return out


def test_repeats_equal_brute_force(spark, monkeypatch):
    passage = varied(77, 90)
    rows = [(i, varied(i, 90) + "\n" + passage + "\n" + varied(i + 50, 40)) for i in range(12)]
    rows += [(20, "a" * 401), (21, "ab" * 900), (22, "b" * 400), (23, passage[:399]), (24, passage[:400]), (25, varied(1, 90) + varied(1, 90)), (26, None), (27, "é" * 300)]
    expected = without_repeats(rows, 400)
    for spans in (repeated_passages.GROUP_SPANS, 1):  # the second deals every group by its stretches
        monkeypatch.setattr(repeated_passages, "GROUP_SPANS", spans)
        got = Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_passages.remove_repeats(table(spark, rows)).collect())
        assert got == expected


def test_maximal_repeats_list_all_occurrences():
    found = {(size, tuple(sorted(at.tolist()))) for at, size in repeated_passages.maximal_repeats([b"xabcdefy", b"zabcdefw", b"qabcdew"], 5)}
    assert found == {(6, (1, 10)), (5, (1, 10, 19))}


def test_repeats_of_odd_rows(odd_docs, no_docs):
    got = Counter((r.doc_id, r.n_bytes, r.n_removed) for r in repeated_passages.remove_repeats(odd_docs).collect())
    assert sum(got.values()) == len(ODD_ROWS)
    assert got[6, 30_000, 30_000] == 1
    assert repeated_passages.remove_repeats(no_docs).count() == 0


def test_repeats_that_go_on_equally_after_their_pieces():
    """Equal pieces in a row have suffixes that are equal to the end of what is compared."""
    found = {(size, tuple(sorted(at.tolist()))) for at, size in repeated_passages.maximal_repeats([b"abcdefg"] * 4, 5)}
    assert (7, (0, 8, 16, 24)) in found


def test_links_among_many_texts_of_one_template(spark):
    """Texts that share most words with all others, while few pairs are alike enough to be linked."""
    rng = np.random.default_rng(5)
    base = [f"w{k}" for k in range(120)]
    rows, sets = [], []
    for i in range(1500):
        words = base.copy()
        for at in rng.choice(120, 5, replace=False):
            words[at] = f"v{at}x{rng.integers(10)}"
        rows.append((i, " ".join(words)))
        sets.append({tuple(words[k:k + 2]) for k in range(119)})
    column = {shingle: k for k, shingle in enumerate(sorted(set().union(*sets)))}
    held = np.zeros((len(sets), len(column)), np.float32)
    for i, shingles in enumerate(sets):
        held[i, [column[s] for s in shingles]] = 1
    common, size = held @ held.T, held.sum(axis=1)
    linked = 100 * common >= 80 * (size[:, None] + size - common)
    root = np.arange(len(sets))
    while (smaller := np.where(linked, root, len(sets)).min(axis=1)).tolist() != root.tolist():
        root = smaller
    assert 50 < len(set(root.tolist())) < 1450
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(table(spark, rows), shingle_words=2).collect()}
    assert got == dict(enumerate(root.tolist()))
