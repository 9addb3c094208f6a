from __future__ import annotations

import random
import re

import xxhash

from clinicframe.llm.simhash import document_near_duplicates, near_duplicate_groups, near_links, without_near_duplicates
from clinicframe.sources.tables import read_table


def print_of(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, radius=3):
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for k, i in enumerate(ids):
        for j in ids[k + 1:]:
            if (prints[i] ^ prints[j]).bit_count() <= radius:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


def test_all_documents_against_brute_force(spark, sf0001):
    prints = {r.doc_id: print_of(r.text) for r in read_table(spark, sf0001, "documents").select("doc_id", "text").collect()}
    groups = components(prints)
    assert {tuple(r) for r in document_near_duplicates(spark, sf0001).collect()} == {(i, f"{p:016x}", groups[i]) for i, p in prints.items()}


def test_links_at_every_distance(spark):
    rng = random.Random(8)
    seeds = [rng.getrandbits(64) for _ in range(60)]
    values = list({s ^ sum(1 << b for b in rng.sample(range(64), k)) for s in seeds for k in (0, 0, 1, 2, 3, 4, 5)})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    expected = components(dict(enumerate(values)))
    for tile in (4, 1024):
        links = [(r.a, r.b) for r in near_links(table, 3, tile).collect()]
        assert all(((a ^ b) & (1 << 64) - 1).bit_count() for a, b in links)
        at = {v: k for k, v in enumerate(signed)}
        root = list(range(len(signed)))
        for _ in range(len(signed)):
            for a, b in links:
                root[at[a]] = root[at[b]] = min(root[at[a]], root[at[b]])
        assert dict(enumerate(root)) == expected


def test_odd_rows(odd_docs, no_docs):
    found = near_duplicate_groups(odd_docs)
    assert found.count() == odd_docs.count()
    assert {r.component_id for r in found.filter("fingerprint = '0000000000000000'").collect()} == {0}
    left = without_near_duplicates(odd_docs)
    assert left.columns == odd_docs.columns and left.filter("doc_id in (1, 2, 6, 7)").count() == 0
    assert near_duplicate_groups(no_docs).count() == 0
