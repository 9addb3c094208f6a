"""Collocations against a count of all phrases in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from clinicframe.llm.phrases import collocations


def by_counting_all(rows: list[tuple], min_count: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        of = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 6):
                of.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, of in counts.items():
        n = sum(c for p, c in of.items() if len(p) == 1)
        frequent = {p: a for p, a in of.items() if len(p) > 1 and a >= min_count}
        inside = {p for q, b in frequent.items() for m in range(2, len(q)) for i in range(len(q) - m + 1) for p in [q[i:i + m]] if b >= frequent[p]}
        best = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * n // (of[p[:k]] * of[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), of[p[:k]], of[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, n, -score) for rank, (score, a, p, l, r) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("bits", [1 << 27, 1 << 15])
def test_equals_counting_all(spark, bits):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(9)] + ["Été", "été", "TO", "to"]
    said = ["New York city hall", "as well as", "in order to", "to to to to to to"]
    rows = []
    for i in range(300):
        parts = [rng.choice(said) if rng.random() < 0.2 else rng.choice(words) for _ in range(rng.choice([3, 40, 90]))]
        rows.append((["en", "fr", None][i % 3], "".join(p + rng.choice([" ", " ", " ", "\t ", ", ", ".\n"]) for p in parts)))
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(4)
    expected = by_counting_all(rows, 20, 60)
    assert len(expected) > 100
    assert sorted(map(tuple, collocations(docs, min_count=20, top=60, bits=bits).collect())) == expected


def test_odd_rows(spark, odd_docs, no_docs):
    expected = by_counting_all([(r.lang, r.text) for r in odd_docs.collect()], 100, 2000)
    assert expected and sorted(map(tuple, collocations(odd_docs).collect())) == expected
    assert collocations(no_docs).count() == 0
