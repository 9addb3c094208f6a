from __future__ import annotations

import numpy as np

from clinicframe.llm.quality_model import document_quality, fit, score_quality
from clinicframe.sources.tables import read_table


def test_learns_single_and_joint_effects():
    rng = np.random.default_rng(0)
    x = rng.uniform(size=(6000, 4))
    y = ((x[:, 0] > 0.6) | ((x[:, 1] > 0.5) ^ (x[:, 2] > 0.5))).astype(float)
    model = fit(x[:4000], y[:4000])
    assert ((model.predict(x[4000:]) > 0.5) == y[4000:]).mean() > 0.93
    assert (1, 2) in model.pairs


def test_held_out_documents(spark, sf001):
    both = document_quality(spark, sf001).join(read_table(spark, sf001, "labels"), "doc_id").filter("held_out")
    assert both.filter("predicted = quality").count() >= 0.95 * both.count()


def test_odd_rows_and_labels(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(3, 1), (4, 0), (5, None), (None, 1), (9, 7)], "doc_id long, quality int")
    found = score_quality(odd_docs, labels)
    assert found.count() == odd_docs.count() and found.filter("score between 0 and 1").count() == odd_docs.count()
    assert score_quality(odd_docs, labels.filter("false")).count() == odd_docs.count()
    assert score_quality(no_docs, labels).count() == 0
