"""Quality rules judged per host.

Each document is measured against fixed rules. Failures are counted per host and the
failure rate is shrunk towards the rate of all hosts by a beta prior fitted to the hosts
themselves, so a host with few documents is not judged by chance. A document that breaks
a hard rule goes. A document that only looks odd (many symbols, repeated lines, strange
word lengths) stays on a host that is otherwise sound and goes on one that is not. A
document that breaks no rule always stays, whatever its host.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicframe.llm.words import words
from clinicframe.session import stored
from clinicframe.sources.tables import read_table

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"


def repeated_words(tokens: list[bytes]) -> int:
    """Words covered by three-word windows that occur twice or more in the text."""
    if len(tokens) < 4:
        return 0
    ids: dict[bytes, int] = {}
    w = np.fromiter((ids.setdefault(t, len(ids)) for t in tokens), np.int64, len(tokens))
    pairs = np.unique(w[:-1] * len(ids) + w[1:], return_inverse=True)[1]
    _, window, n = np.unique(pairs[:-1] * len(ids) + w[2:], return_inverse=True, return_counts=True)
    at = np.flatnonzero(n[window] > 1)
    covered = np.zeros(len(w), bool)
    for shift in range(3):
        covered[at + shift] = True
    return int(covered.sum())


def measure(text: str | None) -> tuple[int, int, int, int, int, int]:
    text = text or ""
    tokens = words(text)
    lines = [x for x in text.split("\n") if x.strip(BLANKS)]
    return (len(tokens), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(tokens), len(lines))


def measures(text_col: str) -> Column:
    """Struct of the text's measures."""
    @F.pandas_udf(MEASURES)
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [x.split()[0] for x in MEASURES.split(", ")]
        for batch in texts:
            yield pd.DataFrame([measure(x) for x in batch], columns=names)

    return of(F.col(text_col))


def hard_failure() -> Column:
    """Under 50 words, or more than half of them in repeated three-word windows."""
    return F.expr("m.n_words < 50 or 100 * m.n_repeat_words > 50 * m.n_words")


def soft_failure(symbols_per_word: float = 0.25, duplicate_lines: float = 0.3) -> Column:
    """Many symbols, many repeated lines, or words of 2 and less or 15 and more characters on average."""
    return F.expr(f"m.n_symbols > {symbols_per_word} * m.n_words or m.n_dup_lines > {duplicate_lines} * m.n_lines "
                  "or m.word_chars < 2 * m.n_words or m.word_chars > 15 * m.n_words")


def host_failure_rates(judged: DataFrame) -> DataFrame:
    """(host, n_docs, n_failed, failure_rate) with the rate shrunk by a beta prior fitted by moments."""
    hosts = stored(judged.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_docs"), F.count_if(F.col("hard") | F.col("soft")).alias("n_failed")), "host-rates")
    rate = F.col("n_failed") / F.col("n_docs")
    mean, spread, inverse = hosts.agg(
        F.sum("n_failed") / F.sum("n_docs"), F.var_pop(rate), F.avg(1 / F.col("n_docs"))).first()
    mean, spread = mean or 0.0, (spread or 0.0) - (mean or 0.0) * (1 - (mean or 0.0)) * (inverse or 0.0)
    # The spread left after chance; with none, hosts are alike and the prior outweighs any host.
    weight = max(mean * (1 - mean) / spread - 1, 1.0) if spread > 1e-9 else 1e9
    return hosts.withColumn("failure_rate", (F.col("n_failed") + F.lit(weight * mean)) / (F.col("n_docs") + F.lit(weight)))


def _verdicts(docs: DataFrame, text_col: str, host_col: str, max_failure_rate: float) -> DataFrame:
    """(doc, quality_rules): each whole row of docs and what judge says about it."""
    judged = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(host_col).alias("host"),
                         measures(text_col).alias("m"))
    judged = judged.select("*", hard_failure().alias("hard"), soft_failure().alias("soft"))
    rates = host_failure_rates(judged).select(F.col("host").alias("rated"), "failure_rate")
    kept = ~F.col("hard") & ~(F.col("soft") & (F.col("failure_rate") > max_failure_rate))
    return judged.join(rates, F.col("host").eqNullSafe(F.col("rated")), "left").select(
        "doc", F.struct("m.*", F.col("hard").alias("base_failed"), F.col("failure_rate").alias("host_failure_rate"),
                          kept.alias("kept")).alias("quality_rules"))


def judge(docs: DataFrame, text_col: str = "text", host_col: str = "source", max_failure_rate: float = 0.05) -> DataFrame:
    """All columns of docs, then struct quality_rules with the measures, base_failed, host_failure_rate and kept.

    Null text has no words and fails. Rows without a host form one host. Repeated rows
    are judged alike, each on its own. An empty table gives an empty result. A column that
    is already named quality_rules is replaced.
    """
    columns = [F.col(f"doc.`{c}`") for c in docs.columns if c != "quality_rules"]
    return _verdicts(docs, text_col, host_col, max_failure_rate).select(*columns, "quality_rules")


def passing(docs: DataFrame, text_col: str = "text", host_col: str = "source", max_failure_rate: float = 0.05) -> DataFrame:
    """The rows of docs that judge keeps, with all their columns and no other."""
    found = _verdicts(docs, text_col, host_col, max_failure_rate).filter("quality_rules.kept")
    return found.select(*[F.col(f"doc.`{c}`") for c in docs.columns])


def document_rule_verdicts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Every document's measures, whether it breaks a hard rule, its host's failure rate and whether it stays."""
    docs = read_table(spark, warehouse_dir, "documents").select("doc_id", "text", "source")
    return judge(docs).select("doc_id", "quality_rules.*")
