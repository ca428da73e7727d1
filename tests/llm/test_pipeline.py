import hashlib
from collections import Counter

import corpus_pipeline

from .conftest import ODD_ROWS


def test_every_stage_takes_effect(spark, odd_docs, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    counts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = corpus_pipeline.write_and_read(stage(spark, docs, tables_dir), "pipeline-test")
        assert out.columns == docs.columns, name
        counts.append((docs.count(), out.count()))
        if name == "personal data":
            assert out.where("text like '%@mail%.example.com%'").isEmpty()
        docs = out
    good, unique, redacted, mixed = counts
    assert good[0] > good[1] and unique[0] > unique[1] and redacted[0] == redacted[1] and mixed[0] != mixed[1]
    assert corpus_pipeline.tokenise(spark, docs, tables_dir).count() == mixed[1]
    for _, stage in corpus_pipeline.STAGES:
        stage(spark, odd_docs, tables_dir).collect()


def test_token_ids_decode_to_the_text(spark, odd_docs):
    rows = corpus_pipeline.tokenise(spark, odd_docs, "").collect()
    assert all(len(r.ids) == 4 * r.n_tokens for r in rows)
    assert Counter((r.doc_id, r.decoded_sha256) for r in rows) == Counter((r[0], hashlib.sha256((r[1] or "").encode()).hexdigest()) for r in ODD_ROWS)
