"""Toxicity by the nearest labelled examples.

Every word of the examples is a term, weighted by TF-IDF with document frequencies over all
texts. Labelled texts also name the words, and beginnings of words, that set toxic ones
apart. These telling terms and all others form two parts of a text's vector, each of
fixed length, since a few telling words would be lost among hundreds of others. An inverted
index holds the examples in blocks, with the highest weight of each term in each block. The
terms of a text bound its cosine with any example of a block, so blocks are read in the
order of their bounds until none can hold a nearer example than those found: the result is
exact. The votes of the nearest, weighted by their cosine and joined by a few votes at the
overall rate, are the score; the examples themselves are the evidence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicframe.llm.language import LETTERS
from clinicframe.session import stored
from clinicframe.sources.tables import read_table


BEGINNINGS = range(5, 10)  # letters; inflected and compound words share them
TELLING = 0.97  # share of the telling terms in the squared length of a vector that has some


def words_of(text: str | None) -> Counter[bytes]:
    """Counts of lower-cased words; anything but letters divides words."""
    return Counter((text or "").encode("utf-8", "replace").translate(LETTERS).split())


def terms_of(word: bytes) -> list[bytes]:
    """A word and its beginnings, these with a star."""
    letters = word.decode("utf-8", "replace")
    return [word, *(f"{letters[:n]}*".encode() for n in BEGINNINGS if n <= len(letters))]


class Terms:
    """Turns texts into hashes of their terms: all words, and the beginnings that are telling."""

    def __init__(self, telling: list[bytes], most: int = 200_000):
        self.telling, self.most = set(telling), most
        self.roots = {t[:BEGINNINGS[0]] for t in telling}
        self.hashes = np.array(sorted(map(xxhash.xxh64_intdigest, telling)), np.uint64)
        self.known: dict[bytes, list[int]] = {}  # hashes of the words seen last

    def of(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Distinct hashes in order and how often each occurs."""
        if len(self.known) > self.most:
            self.known.clear()
        found: list[int] = []
        times: list[int] = []
        for word, n in words_of(text).items():
            hashes = self.known.get(word)
            if hashes is None:
                hashes = [xxhash.xxh64_intdigest(word)]
                if word[:BEGINNINGS[0]] in self.roots:
                    hashes += [xxhash.xxh64_intdigest(t) for t in terms_of(word)[1:] if t in self.telling]
                self.known[word] = hashes
            found += hashes
            times += [n] * len(hashes)
        distinct, at = np.unique(np.array(found, np.uint64), return_inverse=True)
        return distinct, np.bincount(at, times, len(distinct)).astype(np.int64)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, sizes of them, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class BlockMaxIndex:
    """Examples over the sorted hashes of their terms, searched exactly for the highest cosines."""

    def __init__(self, vocabulary: np.ndarray, idf: np.ndarray, telling: np.ndarray,
                 examples: list[tuple[int, float, np.ndarray, np.ndarray]], block: int = 256):
        self.vocabulary, self.idf, self.block = vocabulary, idf, block
        self.telling = np.isin(vocabulary, telling)
        rows = [(key, label, *self.vector(hashes, times)) for key, label, hashes, times in examples]
        rows = sorted((r for r in rows if len(r[2])), key=self._likeness)
        self.keys, self.labels = np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows], float)
        self.n_blocks = -(-len(rows) // block)
        term = np.concatenate([np.zeros(0, np.int64), *(r[2] for r in rows)])
        place = np.repeat(np.arange(len(rows)), [len(r[2]) for r in rows])
        order = np.lexsort((place, term))
        term, self.place = term[order], place[order].astype(np.int32)
        self.weight = np.concatenate([np.zeros(0), *(r[3] for r in rows)])[order].astype(np.float32)
        # runs of postings of one term in one block, with their highest weight
        self.run = np.flatnonzero(np.diff(term * max(self.n_blocks, 1) + self.place // block, prepend=-1))
        self.run_size = np.diff(self.run, append=len(term))
        self.run_block = self.place[self.run] // block
        self.run_most = np.maximum.reduceat(self.weight, self.run) * np.float32(1 + 1e-6) if len(term) else self.weight
        self.first_run = np.searchsorted(term[self.run], np.arange(len(vocabulary) + 1))

    def _likeness(self, row: tuple) -> tuple:
        """Puts examples with the same telling terms together, and then those that share their commonest words."""
        at = row[2]
        return at[self.telling[at]].tolist(), at[np.argsort(self.idf[at], kind="stable")[:8]].tolist(), row[0]

    def vector(self, hashes: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Term numbers and weights of unit length, from a text's distinct hashes and their counts."""
        at = np.searchsorted(self.vocabulary, hashes)
        held = at < len(self.vocabulary)
        held[held] = self.vocabulary[at[held]] == hashes[held]
        at = at[held]
        weights = (1 + np.log(times[held])) * self.idf[at]
        telling = self.telling[at]
        squares = weights ** 2
        parts = np.array([squares[~telling].sum(), squares[telling].sum()])
        shares = np.array([1 - TELLING, TELLING]) if parts.all() else np.ones(2)
        return at, weights * np.sqrt(shares / np.maximum(parts, 1e-12))[telling.astype(int)]

    def nearest(self, hashes: np.ndarray, times: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the k examples with the highest cosine above zero; of equals the first."""
        at, weights = self.vector(hashes, times)
        places, cosines = np.zeros(0, np.int64), np.zeros(0)
        n_runs = self.first_run[at + 1] - self.first_run[at]
        runs, weights = _ranges(self.first_run[at], n_runs), np.repeat(weights, n_runs)
        blocks = self.run_block[runs]
        bounds = np.bincount(blocks, weights * self.run_most[runs], self.n_blocks)
        order = np.argsort(-bounds, kind="stable")
        start, size = 0, 4
        while start < len(order):
            least = cosines[-1] - 1e-9 if len(cosines) == k else 0.0
            chosen = order[start:start + size]
            chosen = chosen[bounds[chosen] > least]
            if not len(chosen):
                break
            open_blocks = np.zeros(self.n_blocks, bool)
            open_blocks[chosen] = True
            read = open_blocks[blocks]
            sizes = self.run_size[runs[read]]
            postings = _ranges(self.run[runs[read]], sizes)
            dots = np.bincount(self.place[postings], np.repeat(weights[read], sizes) * self.weight[postings], len(self.keys))
            here = np.flatnonzero(dots > least)
            places, cosines = np.concatenate([places, here]), np.concatenate([cosines, dots[here]])
            best = np.lexsort((places, -cosines.round(9)))[:k]
            places, cosines = places[best], cosines[best]
            start, size = start + size, size * 2
        return places, cosines


def telling_terms(examples: DataFrame, min_score: float = 5.0, min_share: float = 0.75) -> list[bytes]:
    """Terms that are in more toxic texts than chance allows.

    examples has columns y and terms (distinct). min_score is in standard deviations,
    min_share the least share of toxic texts among those that hold the term.
    """
    n, toxic = examples.agg(F.count("y"), F.coalesce(F.sum("y"), F.lit(0.0))).first()
    rate = toxic / n if n else 0.0
    seen = examples.select("y", F.explode("terms").alias("term")).groupBy("term").agg(F.count("y").alias("df"), F.sum("y").alias("hits"))
    above = (F.col("hits") - F.col("df") * rate) / F.sqrt(F.col("df") * max(rate * (1 - rate), 1e-9))
    rows = seen.filter((above >= min_score) & (F.col("hits") >= min_share * F.col("df")) & (F.col("df") > 2)).orderBy("term").collect()
    return [bytes(r.term) for r in rows]


def inverse_frequencies(texts: DataFrame, terms: Terms, vocabulary: np.ndarray) -> np.ndarray:
    """Inverse document frequency of each hash of the vocabulary over all texts; tasks add up before the shuffle."""
    shared = texts.sparkSession.sparkContext.broadcast((terms, vocabulary))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms, vocabulary = shared.value
        seen = np.zeros(len(vocabulary) + 1, np.int64)  # the last is the number of texts
        for batch in batches:
            for text in batch["text"]:
                hashes, _ = terms.of(text)
                at = np.searchsorted(vocabulary, hashes)
                held = at < len(vocabulary)
                held[held] = vocabulary[at[held]] == hashes[held]
                seen[at[held]] += 1
            seen[-1] += len(batch)
        at = np.flatnonzero(seen)
        yield pd.DataFrame({"term": at, "n": seen[at]})

    found = texts.select("text").mapInPandas(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    seen = np.zeros(len(vocabulary) + 1)
    seen[found["term"].to_numpy(np.int64)] = found["n"]
    return np.log((1 + seen[-1]) / (1 + seen[:-1])) + 0.1


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                   max_examples: int = 10_000, k: int = 25, prior_votes: float = 0.5) -> DataFrame:
    """One row per input row: (id_col, score, evidence), the ids of the five nearest examples.

    labels has id_col and label_col (0, 1 or null). At most max_examples labelled rows, chosen
    by a hash of their ids, become examples; every text is scored whole against all of them.
    A text that shares no word with any example, null and empty ones too, has no neighbours and
    gets the rate of toxic texts among examples without telling terms. Repeated rows repeat.
    Ids may be of any type.
    """
    chosen = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("y")).filter("id is not null and y in (0, 1)")
    chosen = chosen.dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(max_examples)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def termed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(terms=[list({t for w in words_of(x) for t in terms_of(w)}) for x in batch.pop("text")])

    examples = stored(texts.join(F.broadcast(chosen), "id"), "toxicity-examples")
    terms = telling_terms(examples.select("y", "text").mapInPandas(termed, "y double, terms array<binary>"))
    telling = Terms(terms)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [telling.of(x) for x in batch.pop("text")]
            yield batch.assign(hashes=[h.tobytes() for h, _ in found], times=[n.astype("<u4").tobytes() for _, n in found])

    rows = examples.select(F.col("id").cast("string").alias("id"), "y", "text").mapInPandas(
        counted, "id string, y double, hashes binary, times binary").orderBy("id").collect()
    held = [(r.y, np.frombuffer(r.hashes, np.uint64), np.frombuffer(r.times, "<u4")) for r in rows]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(h for _, h, _ in held)]))
    index = BlockMaxIndex(vocabulary, inverse_frequencies(texts, telling, vocabulary), telling.hashes, [(i, *x) for i, x in enumerate(held)])
    silent = [y for y, h, _ in held if not np.isin(h, telling.hashes).any()]
    rest = (sum(silent) + 0.5) / (len(silent) + 10)
    shared = docs.sparkSession.sparkContext.broadcast((index, telling, rest, [r.id for r in rows]))

    @F.pandas_udf("score double, evidence array<string>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        index, telling, rest, ids = shared.value
        for batch in batches:
            out = []
            for text in batch:
                places, cosines = index.nearest(*telling.of(text), k)
                votes = (cosines @ index.labels[places] + prior_votes * rest) / (cosines.sum() + prior_votes)
                out.append((float(votes), [ids[i] for i in index.keys[places[:5]]]))
            yield pd.DataFrame(out, columns=["score", "evidence"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return texts.select("id", scored("text").alias("s")).select(
        F.col("id").alias(id_col), "s.score", F.col("s.evidence").cast(f"array<{id_type}>").alias("evidence"))


def document_toxicity(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Every document's toxicity score, learned from two thirds of the labelled ones; held_out marks the last third."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    labels = read_table(spark, warehouse_dir, "labels").filter(fold != 1).select("doc_id", "toxic")
    docs = read_table(spark, warehouse_dir, "documents").select("doc_id", "text")
    return score_toxicity(docs, labels).select(
        "doc_id", (fold == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "evidence")
