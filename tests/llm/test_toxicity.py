from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from clinicframe.llm.toxicity import TELLING, BlockMaxIndex, document_toxicity, score_toxicity, words_of
from clinicframe.sources.tables import read_table


def test_nearest_are_those_of_a_full_search():
    rng = random.Random(4)
    vocabulary = np.arange(10, 90, 2, dtype=np.uint64)
    idf, telling = np.array([0.2 + rng.random() for _ in vocabulary]), vocabulary[:5]

    def text():
        hashes = np.array(sorted(rng.sample(range(10, 95), rng.randint(0, 12))), np.uint64)
        return hashes, np.array([rng.randint(1, 4) for _ in hashes], np.int64)

    examples = [(i, i % 2, *text()) for i in range(500)]
    index = BlockMaxIndex(vocabulary, idf, telling, examples, block=16)

    def dense(hashes, times):
        n = dict(zip(hashes.tolist(), times.tolist(), strict=True))
        v = np.array([(1 + np.log(n[h])) * w if h in n else 0 for h, w in zip(vocabulary.tolist(), idf, strict=True)])
        first, rest = np.linalg.norm(v[:5]), np.linalg.norm(v[5:])
        both = first > 0 and rest > 0
        return np.concatenate([v[:5] / max(first, 1e-9) * (TELLING if both else 1) ** 0.5, v[5:] / max(rest, 1e-9) * (1 - TELLING if both else 1) ** 0.5])

    matrix = np.array([dense(*x[2:]) for x in examples])
    for _ in range(200):
        query = text()
        every = matrix @ dense(*query)
        places, cosines = index.nearest(*query, 10)
        assert np.allclose(cosines, [c for c in sorted(every, reverse=True)[:10] if c > 0], atol=1e-5)
        assert np.allclose(every[index.keys[places]], cosines, atol=1e-5)


def test_only_texts_of_unknown_words_lack_neighbours(spark, sf001):
    docs = read_table(spark, sf001, "documents").select("doc_id", "text")
    learned = read_table(spark, sf001, "labels").filter("crc32(cast(doc_id as string)) % 3 != 1 and toxic in (0, 1)")
    examples = [set(words_of(r.text)) for r in docs.join(learned, "doc_id", "left_semi").collect()]
    few = document_toxicity(spark, sf001).filter("size(evidence) < 5").join(docs, "doc_id").collect()
    assert all(len(r.evidence) == sum(not x.isdisjoint(words_of(r.text)) for x in examples) for r in few)


def test_held_out_documents(spark, sf001):
    both = document_toxicity(spark, sf001).join(read_table(spark, sf001, "labels"), "doc_id").filter("held_out")
    toxic, flagged = both.filter("toxic = 1"), both.filter("predicted = 1")
    assert toxic.filter("predicted = 1").count() >= 0.6 * toxic.count() and flagged.filter("toxic = 1").count() >= 0.8 * flagged.count()


def test_odd_rows_and_labels(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(3, 1), (4, 0), (5, None), (None, 1), (3, 1)], "doc_id long, toxic int")
    assert score_toxicity(odd_docs, labels).filter("score between 0 and 1").count() == odd_docs.count()
    assert score_toxicity(odd_docs, labels.filter("false")).count() == odd_docs.count()
    assert score_toxicity(no_docs, labels).count() == 0
    named = lambda df: df.withColumn("doc_id", F.concat(F.lit("d"), "doc_id"))
    found = score_toxicity(named(odd_docs), named(labels))
    assert found.count() == odd_docs.count() and found.filter("exists(evidence, e -> e not in ('d3', 'd4'))").count() == 0
