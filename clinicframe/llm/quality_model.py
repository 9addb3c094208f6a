"""Quality classifier: a generalised additive model with pairwise interactions.

Texts are reduced to a few measures, each cut into bins. Boosting goes round the measures
in turn and fits a tree of at most four leaves on one measure at a time to what is still
unexplained; the trees of a measure add up to one table of bin values. The pairs of
measures that explain most of the rest get tables of their own in the same way. A score is
the logistic of a sum of table look-ups, so every part of it can be read off the tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicframe.llm.host_rules import BLANKS, repeated_words
from clinicframe.llm.words import words
from clinicframe.session import stored
from clinicframe.sources.tables import read_table

MEASURES = ("log_words", "word_length", "symbols", "digits", "upper_case", "exclamations", "bars", "sentence_words",
            "distinct_words", "repeated_words", "repeated_lines", "short_words", "non_ascii")


def measures_of(text: str | None) -> list[float]:
    raw, w = (text or "").encode("utf-8", "replace"), words(text)
    n = max(len(w), 1)
    count = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    shown = max(len(raw) - sum(count[ord(c)] for c in BLANKS), 1)
    upper, lower = count[65:91].sum(), count[97:123].sum()
    lines = [x for x in (text or "").split("\n") if x.strip(BLANKS)]
    symbols = count[33:127].sum() - count[48:58].sum() - upper - lower
    return [np.log1p(len(w)), shown / n, symbols / shown, count[48:58].sum() / shown, upper / max(upper + lower, 1),
            count[33] / n, count[124] / n, n / (1 + count[46] + count[63] + count[33]), len(set(w)) / n, repeated_words(w) / n,
            1 - len(set(lines)) / max(len(lines), 1), sum(len(x) < 4 for x in w) / n, count[128:].sum() / shown]


def text_measures(text_col: str) -> Column:
    @F.pandas_udf("array<double>")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([measures_of(x) for x in batch])

    return of(F.col(text_col))


def _leaves(g: np.ndarray, h: np.ndarray, depth: int) -> np.ndarray:
    """Newton steps of the best tree on ordered bins, given gradient and curvature sums per bin."""
    value = np.full(len(g), g.sum() / (h.sum() + 1.0))
    if depth and len(g) > 1:
        a, b = g.cumsum()[:-1], h.cumsum()[:-1]
        k = int(np.argmax(a * a / (b + 1.0) + (g.sum() - a) ** 2 / (h.sum() - b + 1.0))) + 1
        value = np.concatenate([_leaves(g[:k], h[:k], depth - 1), _leaves(g[k:], h[k:], depth - 1)])
    return value


def _pair_leaves(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """The best tree that cuts a grid once along its rows and each part once along its columns; and its gain."""
    best = np.zeros_like(g), -1.0
    for k in range(1, len(g)):
        parts = [(g[s].sum(axis=0), h[s].sum(axis=0)) for s in (slice(k), slice(k, None))]
        sides = [_leaves(*x, 1) for x in parts]
        gain = sum(float((v * x).sum()) for v, (x, _) in zip(sides, parts, strict=True))
        if gain > best[1]:
            best = np.vstack([np.tile(sides[0], (k, 1)), np.tile(sides[1], (len(g) - k, 1))]), gain
    return best


@dataclass
class AdditiveModel:
    """Bin edges and value tables; predict() adds them up for many rows at once."""

    edges: list[np.ndarray]
    start: float
    tables: list[np.ndarray]
    coarse: int = 4  # bins of a single measure in one bin of a pair
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(self.edges)], axis=1)

    def predict(self, x: np.ndarray) -> np.ndarray:
        b = self.bins(x)
        total = self.start + sum(t[b[:, j]] for j, t in enumerate(self.tables))
        for (i, j), t in self.pairs.items():
            total = total + t[b[:, i] // self.coarse, b[:, j] // self.coarse]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 60, rate: float = 0.15, n_bins: int = 32, n_pairs: int = 5) -> AdditiveModel:
    """Boost the single tables, then those of the most useful pairs. Without rows of both labels, scores are constant."""
    mean = (y.sum() + 0.5) / (len(y) + 1)
    edges = [np.unique(np.quantile(c, np.arange(1, n_bins) / n_bins)) if len(y) else np.zeros(0) for c in x.T]
    model = AdditiveModel(edges, float(np.log(mean / (1 - mean))), [np.zeros(len(e) + 1) for e in edges])
    if len(np.unique(y)) < 2:
        return model
    b, logit = model.bins(x), np.full(len(y), model.start)

    def sums(at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-logit))
        return np.bincount(at, y - p, n), np.bincount(at, p * (1 - p), n)

    for _ in range(rounds):
        for j, table in enumerate(model.tables):
            step = rate * _leaves(*sums(b[:, j], len(table)), 2)
            table += step
            logit += step[b[:, j]]
    size = n_bins // model.coarse
    cells = {(i, j): b[:, i] // model.coarse * size + b[:, j] // model.coarse for i, j in combinations(range(x.shape[1]), 2)}
    grid = lambda pair: [s.reshape(size, size) for s in sums(cells[pair], size * size)]
    for pair in sorted(cells, key=lambda c: -_pair_leaves(*grid(c))[1])[:n_pairs]:
        model.pairs[pair] = np.zeros((size, size))
    for _ in range(rounds // 2):
        for pair, table in model.pairs.items():
            step = rate * _pair_leaves(*grid(pair))[0]
            table += step
            logit += step.ravel()[cells[pair]]
    return model


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                  max_examples: int = 50_000) -> DataFrame:
    """One row per input row: (id_col, score), the probability of label 1.

    labels has id_col and label_col (0, 1 or null). The model is fitted on the driver to at
    most max_examples labelled rows, chosen by a hash of their ids; their measures alone go
    there. Null and empty texts are scored by their measures like any other. Repeated rows repeat.
    """
    measured = stored(docs.select(F.col(id_col).alias("id"), text_measures(text_col).alias("x")), "quality-measures")
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("y")).filter("y in (0, 1)")
    rows = measured.join(known, "id").orderBy(F.xxhash64("id"), "id", "y").limit(max_examples).select("x", "y").toPandas()
    x = np.array(rows["x"].tolist(), float).reshape(-1, len(MEASURES))
    model = docs.sparkSession.sparkContext.broadcast(fit(x, rows["y"].to_numpy(float)))

    @F.pandas_udf("double")
    def predicted(xs: pd.Series) -> pd.Series:
        return pd.Series(model.value.predict(np.stack(xs.to_list())) if len(xs) else [], dtype=float)

    return measured.select(F.col("id").alias(id_col), predicted("x").alias("score"))


def document_quality(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Every document's quality score, learned from two thirds of the labelled ones; held_out marks the last third."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    labels = read_table(spark, warehouse_dir, "labels").filter(fold != 1).select("doc_id", "quality")
    docs = read_table(spark, warehouse_dir, "documents").select("doc_id", "text")
    return score_quality(docs, labels).select(
        "doc_id", (fold == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
