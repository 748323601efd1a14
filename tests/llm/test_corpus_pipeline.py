"""The corpus pipeline: columns survive, and every stage's decision takes effect."""

from collections import Counter

import pytest
from llm.conftest import odd_rows

import corpus_pipeline
from blotter.llm.common import documents


def test_stages_keep_columns_and_whole_documents(spark, sf001):
    docs = documents(spark, sf001)
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.settled(stage(spark, docs, sf001), "stage")
        assert docs.columns == columns, name
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left <= ids and docs.count() == len(left)
        ids = left
    packed = corpus_pipeline.packing(spark, docs, sf001)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == ids
    assert corpus_pipeline.secret_scan(spark, docs, sf001).where("text rlike '[0-9a-f]{24}'").count() == 0


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_odd_rows_pass_every_stage(spark, sf001, odd_docs, name, stage):
    rows = Counter(i for i, _ in odd_rows())
    out = stage(spark, odd_docs, sf001)
    found = Counter(r.doc_id for r in (out.where("piece = 0") if name == "packing" else out).collect())
    # Without an id a row stays, and rows that share one stay or go together.
    assert found[None] == 1 and all(n == rows[i] for i, n in found.items())
    if name != "packing":
        assert out.columns == odd_docs.columns
    if name == "near dedup":
        assert 4 in found and not {2, 3, 5} & set(found)
    assert stage(spark, odd_docs.limit(0), sf001).count() == 0
