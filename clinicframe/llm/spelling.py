"""Spelling variants: words one edit apart, found by k-d trees over letter counts.

One inserted, deleted or replaced letter adds at most one letter to a word's counts and takes
at most one away, so a word's variants lie in a small box around its counts. Words are
dealt into the cells of one tree for each length; every cell also gets the words, of its own
length and one shorter, that can reach into it. Within a cell the tree goes on, boxes out of
reach are skipped, and for the words left the order of letters decides.

The upper levels of the trees are fitted on a bounded sample of words, which sets only how
evenly cells fill: every word lies in a cell and every cell in reach is searched.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicframe.session import stored

#: Runs of letters in UTF-8: A to Z in lower case, and U+00C0 to U+00FF.
RUN = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
#: Words that a cell, and a leaf within it, should hold at most.
CELL, LEAF = 20_000, 48


def word_counts(docs: DataFrame, text_col: str, min_chars: int, min_count: int, at_once: int = 1 << 20) -> DataFrame:
    """(word, n, chars): how often each run of letters occurs, of those long and frequent enough. Only A-Z are lower-cased."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def rows() -> pa.RecordBatch:
            words = [w.decode() for w in seen]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                seen.update(RUN.findall((text.as_py() or "").encode("utf-8", "replace").lower()))
                if len(seen) > at_once:
                    yield rows()
                    seen.clear()
        yield rows()

    parts = docs.select(text_col).mapInArrow(counted, "word string, n long").filter(F.length("word") >= min_chars)
    return parts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count).withColumn("chars", F.length("word"))


def letter_codes(words: list[str]) -> np.ndarray:
    """One row of letter codes for each of some words of equal length."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each of a to z, and any other letter, occurs in each row."""
    known = np.stack([(codes == c).sum(axis=1) for c in range(ord("a"), ord("z") + 1)], axis=1)
    return np.column_stack([known, codes.shape[1] - known.sum(axis=1)]).astype(np.int32)


def split(counts: np.ndarray) -> tuple[int, int] | None:
    """The most varied letter and a count with rows on both sides (up to it, above it); None if all rows are equal."""
    spread = counts.var(axis=0)
    letter = int(spread.argmax())
    return (letter, int(counts[:, letter].mean())) if spread[letter] > 0 else None


def fitted(counts: np.ndarray, cells: float):
    """A tree of about so many cells: (letter, most, tree up to most, tree above), or None for a cell."""
    at = split(counts) if cells > 1 and len(counts) > 1 else None
    if at is None:
        return None
    low = counts[:, at[0]] <= at[1]
    return *at, fitted(counts[low], cells * low.mean()), fitted(counts[~low], cells * (~low).mean())


def cells_in_reach(tree, counts: np.ndarray, more: int, less: int) -> Iterator[tuple[int, np.ndarray]]:
    """(cell, rows) for each cell that rows reach by adding up to more letters and taking up to less away."""
    rest = [(tree, 1, np.arange(len(counts)), np.full(len(counts), more), np.full(len(counts), less))]
    while rest:
        node, cell, rows, up, down = rest.pop()
        if not len(rows):
            continue
        if node is None:
            yield cell, rows
            continue
        letter, most, *sides = node
        over = counts[rows, letter] - most
        for k, (side, moves, steps) in enumerate(zip(sides, (down, up), (over, 1 - over), strict=True)):
            cost = np.maximum(steps, 0)
            go = cost <= moves
            rest.append((side, 2 * cell + k, rows[go], (up - cost * k)[go], (down - cost * (1 - k))[go]))


def one_edit(short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows (i of short, j of long) one edit apart; the rows of long have as many letters, or one more."""
    size = short.shape[1]
    if size == long.shape[1]:
        return np.nonzero((short[:, None, :] != long[None, :, :]).sum(axis=2, dtype=np.int32) == 1)
    before = np.logical_and.accumulate(short[:, None, :] == long[None, :, :-1], axis=2).sum(axis=2, dtype=np.int32)
    after = np.logical_and.accumulate((short[:, None, :] == long[None, :, 1:])[:, :, ::-1], axis=2).sum(axis=2, dtype=np.int32)
    return np.nonzero(before + after >= size)


def search(short: np.ndarray, long: np.ndarray, at_once: int = 1 << 22) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (i, j) as one_edit gives them, by a k-d tree over long that skips boxes out of reach."""
    wanted, held = letter_counts(short), letter_counts(long)
    replaced = int(short.shape[1] == long.shape[1])
    rest = [(np.arange(len(short)), np.arange(len(long)))]
    while rest:
        i, j = rest.pop()
        box = held[j]
        low, high = box.min(axis=0), box.max(axis=0)
        missing, extra = (np.maximum(x, 0).sum(axis=1) for x in (low - wanted[i], wanted[i] - high))
        i = i[(missing <= 1) & (extra <= replaced)]
        at = split(box) if len(j) > LEAF else None
        if len(i) and at:
            below = box[:, at[0]] <= at[1]
            rest += [(i, j[below]), (i, j[~below])]
        elif len(i):
            step = max(at_once // (min(len(j), 1 << 10) * long.shape[1]), 1)
            for a in range(0, len(i), step):
                for b in range(0, len(j), 1 << 10):
                    x, y = one_edit(short[i[a:a + step]], long[j[b:b + (1 << 10)]])
                    yield i[a:a + step][x], j[b:b + (1 << 10)][y]


def best_near(owner: np.ndarray, near: np.ndarray, words: pd.DataFrame) -> pd.DataFrame:
    """For each word of the pairs (owner, near), rows of words sorted by word: how many are near, and the most frequent."""
    order = np.lexsort((near, -words["n"].to_numpy()[near], owner))
    of, first, count = np.unique(owner[order], return_index=True, return_counts=True)
    best = words.iloc[near[order][first]]
    return pd.DataFrame({"word": words["word"].to_numpy()[of], "n_near": count, "near_n": best["n"].to_numpy(), "near": best["word"].to_numpy()})


def near_words(words: DataFrame, sample_words: int) -> DataFrame:
    """(word, n_near, near_n, near): for words (word, n, chars) with a near word, their number and the most frequent one."""
    sizes = {r["chars"]: r["count"] for r in words.groupBy("chars").count().collect()}
    sample: dict[int, list[str]] = {}
    for r in words.select("word", "chars").orderBy(F.xxhash64("word")).limit(sample_words).collect():
        sample.setdefault(r["chars"], []).append(r["word"])
    trees = {chars: fitted(letter_counts(letter_codes(some)), sizes[chars] / CELL) for chars, some in sample.items()}

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chars, some in batch.to_pandas().groupby("chars"):
                counts = letter_counts(letter_codes(list(some["word"])))
                for size, role, more, less in ((chars, "held", 0, 0), (chars, "same", 1, 1), (chars + 1, "shorter", 1, 0)):
                    if size in sizes:
                        for cell, rows in cells_in_reach(trees.get(size), counts, more, less):
                            yield pa.RecordBatch.from_pandas(some.iloc[rows].assign(size=size, cell=cell, role=role), preserve_index=False)

    def searched(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("word", ignore_index=True, key=lambda c: c.str.encode("latin-1") if c.name == "word" else c)
        at = {role: np.flatnonzero(cell["role"] == role) for role in ("held", "same", "shorter")}
        codes = {role: letter_codes(list(cell["word"].iloc[rows])) for role, rows in at.items() if len(rows)}
        found = [(np.zeros(0, np.int64),) * 2]
        for role in ("same", "shorter"):
            if role in codes and "held" in codes:
                pairs = [(at[role][i], at["held"][j]) for i, j in search(codes[role], codes["held"])]
                found += pairs if role == "same" else pairs + [(j, i) for i, j in pairs]
        return best_near(*map(np.concatenate, zip(*found, strict=True)), cell)

    parts = words.mapInArrow(dealt, "word string, n long, chars int, size long, cell long, role string").groupBy("size", "cell").applyInPandas(
        searched, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    return parts.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.n")).alias("near_n"), F.col("best.word").alias("near"))


def with_roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last word reached from each by following forms (word, form)."""
    reached = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        reached = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, text_col: str = "text", min_chars: int = 5, min_count: int = 3, dominance: int = 2,
                      sample_words: int = 100_000) -> DataFrame:
    """One row per word of the texts: (word, form, root, n, n_near, form_n).

    Words are runs of letters (A to Z in any case, U+00C0 to U+00FF as they are) with min_chars
    letters and min_count occurrences or more. Two words are near when one inserted, deleted or
    replaced letter turns one into the other. form is a word's most frequent near word, the
    first in code-point order of several, if it occurs at least dominance times as often; root is the last
    word reached over forms, or the word itself. Null, empty and wordless texts add nothing.
    sample_words bounds the words on which the trees' upper levels are fitted.
    """
    words = stored(word_counts(docs, text_col, min_chars, min_count), "spelling-words")
    near = words.select("word", "n", "chars").join(near_words(words, sample_words), "word", "left")
    chosen = F.col("near_n") >= dominance * F.col("n")
    found = stored(near.select("word", F.when(chosen, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                               F.when(chosen, F.col("near_n")).alias("form_n")), "spelling-forms")
    roots = with_roots(found.filter("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
