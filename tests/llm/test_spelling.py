"""Spelling variants against a search of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from clinicframe.llm import spelling


def edits(word: str, letters: set[str]) -> set[str]:
    """Every word one edit away, by trying all."""
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cut if b} | {a + c + b[1:] for a, b in cut if b for c in letters} | {a + c + b for a, b in cut for c in letters}) - {word}


def by_trying_all(texts: list, min_chars: int = 5, min_count: int = 3) -> dict:
    folded = [(t or "").encode().lower().decode() for t in texts]
    n = {w: c for w, c in Counter(w for t in folded for w in re.findall("[a-zÀ-ÿ]+", t)).items() if len(w) >= min_chars and c >= min_count}
    letters = {c for w in n for c in w}
    near = {w: sorted(edits(w, letters) & n.keys(), key=lambda x: (-n[x], x)) for w in n}
    form = {w: x[0] if x and n[x[0]] >= 2 * n[w] else None for w, x in near.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


def found(docs) -> dict:
    rows = spelling.spelling_variants(docs).collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


@pytest.mark.parametrize("cell", [20_000, 40])
def test_equals_trying_all_edits(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL", cell)
    rng = random.Random(3)
    parts = ["on", "ti", "er", "é", "th", "a", "Às", "en", "s"]
    texts = [" ".join("".join(rng.choices(parts, k=rng.choice([3, 3, 4]))) for _ in range(300)) for _ in range(60)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(4)
    expected = by_trying_all(texts)
    assert sum(form is not None for form, *_ in expected.values()) > 50
    assert found(docs) == expected


def test_odd_rows(spark, odd_docs, no_docs):
    assert found(odd_docs) == by_trying_all([r.text for r in odd_docs.collect()])
    assert spelling.spelling_variants(no_docs).count() == 0


def test_every_cell_in_reach_is_searched():
    rng = np.random.default_rng(1)
    words = rng.integers(97, 103, (4000, 7), dtype=np.uint8)
    tree = spelling.fitted(spelling.letter_counts(words[:500]), 30)
    home = {int(r): cell for cell, rows in spelling.cells_in_reach(tree, spelling.letter_counts(words), 0, 0) for r in rows}
    assert len(home) == len(words) and len(set(home.values())) > 10
    reach = {(int(r), cell) for cell, rows in spelling.cells_in_reach(tree, spelling.letter_counts(words), 1, 1) for r in rows}
    i, j = spelling.one_edit(words[:200], words)
    assert len(i) and all((int(a), home[int(b)]) in reach for a, b in zip(i, j, strict=True))
