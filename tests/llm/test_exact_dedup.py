from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from clinicframe.llm.exact_dedup import document_duplicates, duplicate_groups, without_duplicates
from clinicframe.sources.tables import read_table


def brute_force(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    return {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids}


def test_all_documents_against_brute_force(spark, sf001):
    docs = [(r.doc_id, r.text) for r in read_table(spark, sf001, "documents").select("doc_id", "text").collect()]
    assert {tuple(r) for r in document_duplicates(spark, sf001).collect()} == brute_force(docs)


def test_odd_rows(odd_docs, no_docs):
    found = duplicate_groups(odd_docs)
    assert found.count() == odd_docs.count()
    by_id = {r.doc_id: r for r in found.collect()}
    assert (by_id[6].keep_id, by_id[6].group_size, by_id[6].kept) == (5, 4, False)  # ids 5, 5 again, 6 and 7
    assert (by_id[1].keep_id, by_id[1].group_size) == (0, 3)
    assert by_id[None].kept and by_id[None].keep_id is None
    left = without_duplicates(odd_docs)
    assert left.columns == odd_docs.columns and left.filter("doc_id in (1, 6, 7)").count() == 0 and left.filter("doc_id is null").count() == 2
    assert left.filter("doc_id = 5").count() == 1  # delivered twice
    assert duplicate_groups(no_docs).count() == without_duplicates(no_docs).count() == 0


def test_repeated_ids_keep_one_result_per_row(spark, tmp_path):
    """Made-up table: an id delivered three times, an id with two texts, a frequent text and rows without an id."""
    rows = [(1, "a b"), (1, "a  b"), (1, "a b"), (2, "c"), (2, "d"), (None, "c"), (None, None), (3, "d"), *((i, "often") for i in range(10, 700))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    docs = read_table(spark, str(tmp_path), "documents")
    found = document_duplicates(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    sizes = defaultdict(list)
    for r in found:
        sizes[r.doc_id].append((r.keep_id, r.group_size))
    assert sizes[1] == [(1, 3)] * 3 and sorted(sizes[2]) == [(2, 1), (2, 2)] and sizes[3] == [(2, 2)] and sizes[None] == [(None, 1)] * 2
    assert sizes[10] == sizes[699] == [(10, 690)]
    left = without_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in left) == [(0, ""), (0, "c"), (1, left[[r.doc_id for r in left].index(1)].text), (2, "c"), (2, "d"), (10, "often")]


def test_each_text_is_joined_once(spark, joined_rows):
    docs = spark.createDataFrame([(1, "a b"), (2, "a  b"), (3, "c")], "doc_id long, text string")
    left = without_duplicates(docs)
    assert joined_rows(left).count("string") == 1
    assert sorted(r.doc_id for r in left.collect()) == [1, 3]
