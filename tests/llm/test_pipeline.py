from __future__ import annotations

import corpus_pipeline
from clinicframe.sources.tables import read_table


def test_stages_keep_the_columns_and_pack_what_they_kept(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, left, sf0001).checkpoint()
        assert after.columns == docs.columns and 0 < after.count() <= left.count()
        left = after
    packed = corpus_pipeline.run(spark, sf0001)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in left.select("doc_id").collect()}


def test_odd_rows_and_no_rows(spark, odd_docs, no_docs):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, odd_docs, "").columns == odd_docs.columns
        assert stage(spark, no_docs, "").count() == 0
