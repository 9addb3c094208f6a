"""Language identification that weighs the text against what surrounds it.

The text's likelihood under each language comes from letter trigrams counted over all
documents of known language. For web pages three more sources join in by Bayes' rule: the
language that the markup declares, the address suffix and the host. What a declared
value or a host is worth is itself learned by grouped aggregation of the text beliefs:
a host's shares are smoothed towards its domain's, these towards its suffix's, and these
towards all pages'. A page's own belief is left out of its host's share. A class "und",
whose trigrams are all equally likely, takes text that fits no known language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicframe.session import stored
from clinicframe.sources.tables import read_table

BUCKETS = 1 << 16
LANGUAGES = ("de", "en", "es", "fr")
UNKNOWN = "und"
#: Lower-cases A-Z and turns every other ASCII character that is no letter into a space.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
HIDDEN = re.compile(r"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.S | re.I)


def trigrams(text: str | None) -> np.ndarray:
    """Bucket of each three-byte window over the words of a text."""
    b = np.frombuffer(b" " + b" ".join((text or "").encode("utf-8", "replace").translate(LETTERS).split()) + b" ", np.uint8).astype(np.uint32)
    return ((b[:-2] * 0x9E3779B1 + b[1:-1] * 0x85EBCA6B + b[2:] * 0xC2B2AE35) >> 16).astype(np.uint16) if len(b) > 2 else np.zeros(0, np.uint16)


def train(docs: DataFrame, languages: tuple[str, ...] = LANGUAGES, text_col: str = "text", lang_col: str = "lang") -> np.ndarray:
    """Log likelihood of each bucket under each language and, last, under UNKNOWN; counted over all labelled rows.

    The counts that reach the driver are at most one per language and bucket.
    """
    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).filter(F.col("lang").isin(*languages))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                np.add.at(n[languages.index(lang)], trigrams(text), 1)
        lang, bucket = np.nonzero(n)
        yield pd.DataFrame({"lang": lang, "bucket": bucket, "n": n[lang, bucket]})

    seen = known.mapInPandas(counted, "lang int, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full((len(languages) + 1, BUCKETS), 0.5)
    counts[seen["lang"], seen["bucket"]] += seen["n"]
    counts[-1] = 1
    return np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def text_likelihoods(spark: SparkSession, model: np.ndarray, markup: bool):
    """Column function: text to its log likelihood under each class. Three windows share a letter, so each counts a third."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = shared.value
        for batch in texts:
            shown = (HIDDEN.sub(" ", x or "") for x in batch) if markup else batch
            yield pd.Series([table[:, trigrams(x)].sum(axis=1, dtype=np.float64) / 3 for x in shown])

    return of


def _scaled(logs: Column) -> Column:
    """Probabilities from unnormalised log probabilities."""
    top = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(top, lambda x: x / F.aggregate(top, F.lit(0.0), lambda a, y: a + y))


def _sums(n: int) -> Column:
    return F.array(*[F.sum(F.col("belief")[k]) for k in range(n)])


def _smoothed(counts: Column, parent: Column, weight: float) -> Column:
    """Shares of the counts with weight more observations spread like the parent's shares."""
    total = F.aggregate(counts, F.lit(weight), lambda a, y: a + y)
    return F.zip_with(counts, parent, lambda c, p: (F.greatest(c, F.lit(0.0)) + weight * p) / total)


def fuse(evidence: DataFrame, classes: tuple[str, ...], weight: float = 5.0) -> DataFrame:
    """(id, lang, confidence) from columns id, likelihood, declared, suffix, domain and host; missing ones may be null."""
    n = len(classes)
    evidence = stored(evidence.withColumn("belief", _scaled(F.col("likelihood"))), "language-evidence")
    hosts = stored(evidence.groupBy("suffix", "domain", "host").agg(_sums(n).alias("at_host")), "language-hosts")
    flat = F.array(*[F.lit(1.0 / n)] * n)
    added = lambda name: F.array(*[F.sum(F.col(name)[k]) for k in range(n)])
    domains = hosts.groupBy("suffix", "domain").agg(added("at_host").alias("at_domain"))
    suffixes = domains.groupBy("suffix").agg(added("at_domain").alias("at_suffix"))
    total = suffixes.agg(added("at_suffix")).first()[0] or [0.0] * n
    everywhere = _smoothed(F.array(*[F.lit(float(x or 0)) for x in total]), flat, weight)
    suffixes = suffixes.select(F.col("suffix").alias("s"), _smoothed(F.col("at_suffix"), everywhere, weight).alias("suffix_share"))
    domains = domains.join(suffixes, F.col("suffix").eqNullSafe(F.col("s"))).select(
        F.col("suffix").alias("s"), F.col("domain").alias("d"), _smoothed(F.col("at_domain"), F.col("suffix_share"), weight).alias("domain_share"))
    hosts = hosts.join(domains, F.col("suffix").eqNullSafe(F.col("s")) & F.col("domain").eqNullSafe(F.col("d"))).select(
        "s", "d", F.col("host").alias("h"), "at_host", "domain_share")
    declared = evidence.filter("declared is not null").groupBy(F.col("declared").alias("said")).agg(_sums(n).alias("when_said"))
    said = F.zip_with("when_said", everywhere, lambda c, p: F.log((c + p) / (p * float(sum(x or 0 for x in total) + 1))))
    prior = _smoothed(F.zip_with("at_host", "belief", lambda c, b: c - b), F.col("domain_share"), weight)
    found = evidence.join(hosts, F.col("suffix").eqNullSafe(F.col("s")) & F.col("domain").eqNullSafe(F.col("d")) & F.col("host").eqNullSafe(F.col("h")))
    found = found.join(declared, F.col("declared") == F.col("said"), "left").select(
        "id", _scaled(F.zip_with(F.zip_with("likelihood", prior, lambda a, p: a + F.log(p)),
                                 F.coalesce(said, F.array(*[F.lit(0.0)] * n)), lambda a, b: a + b)).alias("p"))
    return found.select("id", F.array(*map(F.lit, classes))[F.array_position("p", F.array_max("p")).cast("int") - 1].alias("lang"),
                        F.array_max("p").alias("confidence"))


def declared_language(html: Column) -> Column:
    """The language that the first <html> tag with a lang attribute names, or null. Tags may be of any length."""
    tags = F.array_join(F.regexp_extract_all(html, F.lit(r"(?i)<html[^>]*"), F.lit(0)), ">")
    return F.nullif(F.lower(F.regexp_extract(tags, r"(?i)\slang\s*=\s*[\"']?([a-z]{2,3})\b", 1)), F.lit(""))


def page_languages(pages: DataFrame, known: DataFrame, languages: tuple[str, ...] = LANGUAGES) -> DataFrame:
    """One row per page: (page_id, lang, confidence). known has columns text and lang.

    A page without markup, text or address is judged by what it has; with nothing at all it
    gets the most frequent language at that language's share. Repeated rows repeat.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = pages.select(
        F.col("page_id").alias("id"), text_likelihoods(pages.sparkSession, train(known, languages), True)(F.col("html")).alias("likelihood"),
        declared_language(F.col("html")).alias("declared"),
        F.substring_index(host, ".", -1).alias("suffix"), F.substring_index(host, ".", -3).alias("domain"), host.alias("host"))
    return fuse(rows, (*languages, UNKNOWN)).withColumnRenamed("id", "page_id")


def document_languages(docs: DataFrame, languages: tuple[str, ...] = LANGUAGES, id_col: str = "doc_id",
                       text_col: str = "text", host_col: str = "source") -> DataFrame:
    """One row per document: (id_col, lang, confidence), from its text and its source; trained on the column lang."""
    nothing = F.lit(None).cast("string")
    rows = docs.select(F.col(id_col).alias("id"), text_likelihoods(docs.sparkSession, train(docs, languages, text_col), False)(F.col(text_col)).alias("likelihood"),
                       nothing.alias("declared"), nothing.alias("suffix"), nothing.alias("domain"), F.col(host_col).alias("host"))
    return fuse(rows, (*languages, UNKNOWN)).withColumnRenamed("id", id_col)


def in_known_language(docs: DataFrame, min_confidence: float = 0.5) -> DataFrame:
    """The rows of docs in one of the known languages, with all their columns; rows without an id stay."""
    found = document_languages(docs)
    rejected = found.filter((F.col("lang") == UNKNOWN) | (F.col("confidence") < min_confidence)).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def web_page_languages(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The language of every web page, learned from the documents of known language."""
    return page_languages(read_table(spark, warehouse_dir, "pages"), read_table(spark, warehouse_dir, "documents"))
