"""Odd rows that every corpus operator must take: made-up texts for the tests."""

from __future__ import annotations

import pytest

LONG = "alpha beta gamma delta epsilon " * 8000
ODD_TEXTS = [None, "", " \n\t ", "one", "two words", "same text here", "same  text\nhere", "same text here", LONG,
             "<|endoftext|> as text", "tab\tand\x0bbreak\x0c end", "多字节 文本 é ñ ß", "x" * 5000, "\x1c  　  odd spaces  \n\n  "]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null ids, texts, sources and languages, repeated rows, and columns whose names operators use inside."""
    rows = [(i, t, ["en", None, "xx"][i % 3], ["s1", None][i % 2], 7, "kept", 1.5) for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[5], rows[1], (None, "same text here", "en", "s1", 7, "kept", 1.5), (None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, id int, kept string, host double").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.filter("false")


@pytest.fixture(scope="session")
def joined_rows():
    """The columns that a result's last join takes from its left side, with their types."""
    def found(df) -> str:
        node = df._jdf.queryExecution().optimizedPlan()
        while node.nodeName() != "Join":
            node = node.children().head()
        return node.children().head().schema().simpleString()
    return found
