import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from trailmetrics.llm import bpe, source_mixing

from .conftest import ODD_ROWS, table, varied


def test_mix_meets_targets(spark):
    docs = table(spark, [(i, varied(i, 5 + i % 50), "en", f"s{i % 4}" if i % 3 else "hot") for i in range(600)])
    rows = source_mixing.mix_report(docs).collect()
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r, source in zip(sorted(rows, key=lambda r: r.doc_id), [f"s{i % 4}" if i % 3 else "hot" for i in range(600)]):
        sizes[source] += r.size
        taken[source] += r.taken
        targets[source] = r.target
        assert r.taken in (0, r.size, 2 * r.size)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, target in targets.items():
        assert target <= 2 * sizes[source] and abs(taken[source] - target) <= 30
    uncapped = [s for s in sorted(sizes) if targets[s] < 2 * sizes[s]]
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes))}
    assert len({round(targets[s] / weights[s], 6) for s in uncapped}) == 1
    assert Counter(rows) == Counter(source_mixing.mix_report(docs).collect())
    copies = Counter(r.doc_id for r in source_mixing.mix_sources(docs).select("doc_id").collect())
    assert all(copies[r.doc_id] * r.size == r.taken for r in rows)


def test_mix_of_odd_rows(odd_docs, no_docs):
    rows = source_mixing.mix_report(odd_docs).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r[0] for r in ODD_ROWS)
    assert all(r.taken <= 2 * r.size for r in rows)
    assert source_mixing.mix_sources(odd_docs).columns == odd_docs.columns
    assert source_mixing.mix_report(no_docs).count() == source_mixing.mix_sources(no_docs).count() == 0


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))


def test_ids_and_round_trip_equal_the_library(spark, odd_docs, library):
    texts = ["I'll   go\n\n now　", "<|endoftext|>a <|endoftext|>", "aaaa" * 700, "½ ́x\x85 z² Ⅷ", "abc" * 200 + " 12345678901234567890", "'s'S''re"]
    docs = odd_docs.unionByName(table(spark, [(100 + i, t) for i, t in enumerate(texts)]))
    expected = Counter((r[0], tuple(library.encode(r[1] or "", add_special_tokens=False).ids)) for r in ODD_ROWS + [(100 + i, t) for i, t in enumerate(texts)])
    encoded = bpe.encode_documents(docs)
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in encoded.collect()) == expected
    decoded = Counter(tuple(r) for r in bpe.decode_documents(encoded).collect())
    assert decoded == Counter((r.doc_id, r.text or "") for r in docs.collect())


def test_encoding_an_empty_table(no_docs):
    assert bpe.encode_documents(no_docs).count() == 0
