"""Collocations: frequent phrases whose words keep together more than chance would have it.

Phrases are first told apart by Rabin-Karp fingerprints. Prefix sums of a polynomial over
the word hashes give the fingerprint of every run of words at once, and only fingerprints are
shuffled and counted. Those that are frequent are marked in a bitmap of fixed size: single words
and pairs first, then longer runs of which every pair is marked. A marked run may still be a
rare one that shares its mark, so a last pass reads the marked runs from the text, tells them
apart by their words and counts these phrases, which are few.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicframe.llm.setsketch import mixed
from clinicframe.llm.words import WordHashes, slices
from clinicframe.session import stored
from clinicframe.sources.tables import read_table

#: Characters that end a piece of text; every one is read as a full stop.
STOPS = b".,;:!?\n\v\f\r"
AS_STOP = bytes.maketrans(STOPS, b"." * len(STOPS))
ODD = 0x9E3779B97F4A7C15
#: Bits of one bitmap row in Spark.
ROW_BITS = 32_768


class Numbers(dict):
    """A number for each word, in the order of first use."""

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        return n


class Runs:
    """The words of some texts of one language, a full stop between pieces, and the fingerprints of runs of them."""

    def __init__(self, texts: list[str | None], lang: str, hashes: WordHashes):
        joined = " . ".join(x or "" for x in texts).encode("utf-8", "replace").lower()
        self.words = joined.translate(AS_STOP).replace(b".", b" . ").split()
        h = hashes.of(self.words)
        self.stops = np.concatenate([[0], np.cumsum(h == np.uint64(hashes[b"."]))])
        powers = np.cumprod(np.full(len(h) + 1, ODD, np.uint64))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(h * powers[:-1], dtype=np.uint64)])
        self.shifts = np.cumprod(np.full(len(h) + 1, pow(ODD, -1, 1 << 64), np.uint64))
        self.seed = np.uint64(xxhash.xxh64_intdigest(lang, 1))

    def n_words(self) -> int:
        return len(self.words) - int(self.stops[-1])

    def of(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each run of size words begins, and its fingerprint."""
        at = np.flatnonzero(self.stops[size:] == self.stops[:-size]) if size <= len(self.words) else np.zeros(0, np.int64)
        return at, mixed((self.sums[at + size] - self.sums[at]) * self.shifts[at] + self.seed * np.uint64(size))


def marked(bits: np.ndarray, prints: np.ndarray) -> np.ndarray:
    place = prints % np.uint64(8 * len(bits))
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def over_runs(docs: DataFrame, found: Callable[[Runs, str], Iterator[list]], schema: str, at_once: int = 8 << 20) -> DataFrame:
    """What found makes of the texts of docs (lang, body), some of one language at a time; columns as in schema."""
    names = [c.split()[0] for c in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches, "body", at_once):
            langs, texts = (batch.column(c).to_pylist() for c in ("lang", "body"))
            for lang in dict.fromkeys(langs):
                for columns in found(Runs([x for of, x in zip(langs, texts, strict=True) if of == lang], lang, hashes), lang):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return docs.mapInArrow(read, schema)


def frequent_marks(prints: DataFrame, min_count: int, bits: int) -> np.ndarray:
    """Bitmap of the fingerprints that occur min_count times or more in prints (print, n). Its size does not depend on the data."""
    place = F.expr(f"pmod(shiftrightunsigned(print, 1), {bits // 2}) * 2 + (print & 1) + 1")
    rows = prints.groupBy("print").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count).groupBy(
        F.bitmap_bucket_number(place).alias("row")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("held")).collect()
    held = np.zeros(bits // 8, np.uint8)
    for r in rows:
        held[(r["row"] - 1) * ROW_BITS // 8:r["row"] * ROW_BITS // 8] = np.frombuffer(r["held"], np.uint8)
    return held


def phrase_counts(docs: DataFrame, min_count: int, max_words: int, bits: int) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, size, n) for phrases of up to max_words words that occur min_count times or more; and (lang, n), all words."""
    spark = docs.sparkSession

    def short(runs: Runs, lang: str) -> Iterator[list]:
        for size in (1, 2):
            prints, n = np.unique(runs.of(size)[1], return_counts=True)
            yield [prints.view(np.int64), n]

    first = spark.sparkContext.broadcast(frequent_marks(over_runs(docs, short, "print long, n long"), min_count, bits))

    def long(runs: Runs, lang: str) -> Iterator[list]:
        pairs, prints = runs.of(2)
        kept = np.zeros(len(runs.words) + max_words, np.int64)
        kept[pairs[marked(first.value, prints)]] = 1
        before = np.concatenate([[0], np.cumsum(kept)])
        for size in range(3, max_words + 1):
            at, prints = runs.of(size)
            prints, n = np.unique(prints[before[at + size - 1] - before[at] == size - 1], return_counts=True)
            yield [prints.view(np.int64), n]

    every = spark.sparkContext.broadcast(first.value | frequent_marks(over_runs(docs, long, "print long, n long"), min_count, bits))

    def phrases(runs: Runs, lang: str) -> Iterator[list]:
        yield [[lang], [""], [0], [runs.n_words()]]
        numbers = Numbers()
        words = np.fromiter(map(numbers.__getitem__, runs.words), np.int64, len(runs.words))
        for size in range(1, max_words + 1):
            at, prints = runs.of(size)
            at = at[marked(every.value, prints)]
            same = words[at]
            for k in range(1, size):
                same = np.unique(same * len(numbers) + words[at + k], return_inverse=True)[1]
            _, pointers, n = np.unique(same, return_index=True, return_counts=True)
            said = [b" ".join(runs.words[i:i + size]).decode() for i in at[pointers]]
            yield [pa.array([lang] * len(said), pa.string()), pa.array(said, pa.string()), np.full(len(said), size), n]

    counted = stored(over_runs(docs, phrases, "lang string, phrase string, size long, n long").groupBy("lang", "phrase", "size").agg(
        F.sum("n").alias("n")).filter((F.col("n") >= min_count) | (F.col("size") == 0)), "phrase-counts")
    return counted.filter("size > 0"), counted.filter("size = 0").select("lang", "n")


def _part(first: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice("words", first, size), " ")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = 100, max_words: int = 5,
                 inside_percent: int = 100, top: int = 2000, bits: int = 1 << 27) -> DataFrame:
    """The top phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    Texts are lower-cased (A-Z only) and cut at punctuation and line breaks; words lie between
    spaces and tabs. A phrase has 2 to max_words words and occurs min_count times or more, which is a. For each
    place to cut it in two, l and r count the parts and n all words of the language; score is 1000 a n / (l r), rounded
    down, of the cut with the lowest, the first of several. A phrase goes when a longer one that
    holds it occurs at least inside_percent as often. Ranks go by score, then a, then phrase. A null
    language counts as und; null and empty texts add nothing. Counts are exact up to 10^15.
    bits is the size of the bitmaps of frequent fingerprints; it bounds memory and changes no result.
    """
    docs = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("body"))
    counts, totals = phrase_counts(docs, min_count, max_words, bits)
    phrases = counts.filter("size > 1").withColumn("words", F.split("phrase", " "))
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.transform(F.sequence(F.lit(1), (F.col("size") - 1).cast("int")), lambda k: F.struct(
        k.alias("k"), _part(1, k).alias("left"), _part(k + 1, F.size("words") - k).alias("right")))).alias("cut")).select("lang", "phrase", "a", "cut.*")
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("(cast(1000 as decimal(4)) * cast(a as decimal(15)) * cast(n as decimal(15))) div (cast(l as decimal(15)) * cast(r as decimal(15)))")
    scored = cuts.join(totals, "lang").withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    sizes = F.sequence(F.lit(2), (F.col("size") - 1).cast("int"))
    parts = F.flatten(F.transform(sizes, lambda m: F.transform(F.sequence(F.lit(1), F.size("words") - m + 1), lambda i: _part(i, m))))
    held = phrases.filter("size > 2").select("lang", "n", F.explode(F.array_distinct(parts)).alias("phrase"))
    held = held.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = scored.join(held, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < inside_percent * F.col("a"), F.lit(True)))
    ranked = kept.selectExpr("lang", "cast(row_number() over (partition by lang order by score desc, a desc, phrase) as long) as rank", "phrase", "a", "l", "r", "n", "score")
    return ranked.filter(F.col("rank") <= top)


def document_collocations(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The 2000 best collocations of each language over all documents."""
    return collocations(read_table(spark, warehouse_dir, "documents"))
