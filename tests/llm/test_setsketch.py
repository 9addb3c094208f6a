"""Near copies by shingle sets against a comparison of all pairs."""

from __future__ import annotations

import random

from clinicframe.llm.setsketch import near_copy_groups


def shingles(text: str | None, size: int = 4) -> set:
    w = [x for x in (text or "").encode().lower().split()]
    return {tuple(w[i:i + size]) for i in range(max(len(w) - size + 1, 1))} if w else set()


def all_pairs(rows: list[tuple]) -> dict:
    """Smallest reachable id per id, by comparing every pair."""
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: top(i) for i in sets}


def edited(rng: random.Random, words: list[str], edits: int) -> list[str]:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
    return words


def test_components_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    rows = []
    for group in range(12):  # chains of edits, so that the ends of a group no longer resemble each other
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([40, 90, 300]))]
        for _ in range(rng.choice([2, 5, 30])):
            rows.append((len(rows), " ".join(words)))
            words = edited(rng, words, rng.choice([0, 1, 1, 2, 4]))
    base = [f"v{rng.randrange(3000)}" for _ in range(200)]  # a star of copies at the edge of the similarity
    rows += [(len(rows) + k, " ".join(edited(rng, base, rng.choice([2, 4, 5, 6])))) for k in range(60)]
    docs = spark.createDataFrame([((i * 7919) % 10007, t) for i, t in rows], "doc_id long, text string").repartition(5)
    expected = all_pairs([(r.doc_id, r.text) for r in docs.collect()])
    found = {r.doc_id: r for r in near_copy_groups(docs).collect()}
    assert {i: r.component_id for i, r in found.items()} == expected
    assert all(r.kept == (i == r.component_id) for i, r in found.items())


def test_odd_rows(spark, odd_docs, no_docs):
    found = near_copy_groups(odd_docs).collect()
    assert len(found) == odd_docs.count()
    by_id = {r.doc_id: r for r in found if r.doc_id is not None}
    expected = all_pairs([(r.doc_id, r.text) for r in odd_docs.collect() if r.doc_id is not None])
    assert {i: r.component_id for i, r in by_id.items()} == expected
    assert all(r.component_id is None and r.kept for r in found if r.doc_id is None)
    assert by_id[0].n_shingles == 0 and by_id[0].kept and by_id[3].n_shingles == 1
    assert near_copy_groups(no_docs).count() == 0


def test_text_ids(spark):
    docs = spark.createDataFrame([("b", "one two three four five"), ("a", "One two  three four five"), ("c", None)], "doc_id string, text string")
    assert {r.doc_id: r.component_id for r in near_copy_groups(docs).collect()} == {"a": "a", "b": "a", "c": "c"}
