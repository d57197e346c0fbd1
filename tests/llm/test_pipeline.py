import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline

from helpers import documents


def test_every_stage_takes_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, names = docs.columns, [name for name, _ in corpus_pipeline.STAGES]
    assert names == ["quality rules", "near copies", "benchmark decontamination", "personal data", "mixing"]
    for name, stage in corpus_pipeline.STAGES:
        out = corpus_pipeline.written(stage(spark, docs, sf001), "stage")
        assert out.columns[:len(columns)] == columns
        assert 0 < out.count() <= docs.count()
        docs = out


def test_odd_and_empty_tables(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 0
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd).count() == 0


def test_near_copies_with_repeated_and_null_ids(spark):
    one, two, three = (" ".join(f"{name}{k}" for k in range(40)) for name in ("red", "green", "blue"))
    docs = documents(spark, [(1, one), (1, one), (2, one), (2, two), (None, two), (None, three), (None, three)])
    kept = corpus_pipeline.near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, one), (2, two), (None, three)}
    assert kept.count() == 3
