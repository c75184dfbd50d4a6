"""The corpus pipeline on a small table folder."""

import os

import corpus_pipeline


def test_stages_keep_their_promises(spark, sf0001):
    docs = before = corpus_pipeline.documents(spark, sf0001)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, sf0001), "pipeline-test")
        assert docs.columns == before.columns and docs.count() > 0, name
        if name in ("exact dedup", "similarity join"):
            assert docs.select("text").distinct().count() == docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in docs.collect()}
    assert os.path.isdir(sf0001)
