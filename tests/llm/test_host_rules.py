from __future__ import annotations

import random

from clinicframe.llm.host_rules import judge, measure, passing, repeated_words


def covered(w):
    windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
    return len({k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(i, i + 3)})


def test_repeated_words_against_brute_force():
    rng = random.Random(3)
    for _ in range(300):
        w = [rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(rng.randrange(0, 40))]
        assert repeated_words(w) == covered(w)


def test_measures_of_one_text():
    assert measure("a b#\na b#\n\n\nç\ta b#") == (7, 10, 3, 1, 0, 3)
    assert measure(None) == (0, 0, 0, 0, 0, 0)


def test_odd_documents_stay_on_sound_hosts_only(spark):
    rng = random.Random(5)
    clean = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(80))
    rows = [(i, clean(), "good") for i in range(300)] + [(1000 + i, clean(), "bad") for i in range(60)]
    rows += [(2000, clean().replace(" ", " # "), "good")] + [(3000 + i, clean().replace(" ", " # "), "bad") for i in range(60)]
    rows += [(4000, "too short", "good")]
    kept = {r.doc_id for r in judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).filter("quality_rules.kept").collect()}
    assert kept == {r[0] for r in rows if r[0] <= 2000}


def test_odd_rows(odd_docs, no_docs):
    found = judge(odd_docs)
    assert found.count() == odd_docs.count() and found.columns == [*odd_docs.columns, "quality_rules"]
    assert found.filter("text is null and quality_rules.base_failed and not quality_rules.kept").count() == 2
    assert judge(no_docs).count() == 0


def test_a_column_named_like_the_verdict(spark):
    said = " ".join(f"word{i}" for i in range(80))
    docs = spark.createDataFrame([(1, said, "s", "mine"), (2, "short", "s", "mine")], "doc_id long, text string, source string, quality_rules string")
    left = passing(docs)
    assert left.columns == docs.columns and [tuple(r) for r in left.collect()] == [(1, said, "s", "mine")]
    assert judge(docs).columns == docs.columns and judge(docs).filter("quality_rules.kept").count() == 1
