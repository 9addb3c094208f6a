from __future__ import annotations

from pyspark.sql import functions as F

from clinicframe.llm.language import declared_language, document_languages, in_known_language, page_languages, web_page_languages
from clinicframe.sources.tables import read_table


def test_pages_have_the_language_of_their_document(spark, sf001):
    """A page's address ends with the number of the document that it shows."""
    docs, pages = read_table(spark, sf001, "documents"), read_table(spark, sf001, "pages")
    shown = pages.select("page_id", F.regexp_extract("url", r"/(\d+)", 1).cast("long").alias("doc_id")).join(docs, "doc_id")
    both = web_page_languages(spark, sf001).join(shown.select("page_id", F.col("lang").alias("truth")), "page_id")
    assert both.count() > 100 and both.filter("lang = truth").count() >= 0.98 * both.count()


def test_held_out_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    hidden = docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, F.col("lang")))
    both = document_languages(hidden).join(docs.filter("doc_id % 2 = 1").select("doc_id", F.col("lang").alias("truth")), "doc_id")
    assert both.filter("lang = truth").count() >= 0.98 * both.count()


def test_other_evidence_decides_pages_without_text(spark, sf001):
    docs = read_table(spark, sf001, "documents").select("text", "lang")
    texts = {lang: [r.text for r in docs.filter(F.col("lang") == lang).limit(12).collect()] for lang in ("de", "fr")}
    rows = [(k, f"https://www.a.de/{k}", f"<html lang='de'><p>{t}") for k, t in enumerate(texts["de"])]
    rows += [(50 + k, f"https://www.b.fr/{k}", f"<html lang=fr><p>{t}") for k, t in enumerate(texts["fr"])]
    rows += [(100, "https://www.a.de/x", "<html lang=de><p>12345"), (101, "https://www.b.fr/x", ""), (102, None, None), (None, "no address", "<p>")]
    found = {r.page_id: r.lang for r in page_languages(spark.createDataFrame(rows, "page_id long, url string, html string"), docs).collect()}
    assert len(found) == len(rows) and found[100] == "de" and found[101] == "fr"


def test_unknown_script_is_rejected_and_odd_rows_pass(spark, sf001, odd_docs, no_docs):
    docs = read_table(spark, sf001, "documents").select("doc_id", "text", "lang", "source")
    other = spark.createDataFrame([(-1, "これは日本語の文章です。" * 40, None, "s")], docs.schema)
    kept = in_known_language(docs.unionByName(other))
    assert kept.filter("doc_id = -1").count() == 0 and kept.count() >= 0.99 * docs.count()
    assert document_languages(odd_docs).count() == odd_docs.count()
    assert in_known_language(odd_docs).columns == odd_docs.columns
    assert in_known_language(no_docs).count() == 0


def test_declared_language_is_found_anywhere_in_the_tag(spark):
    """Made-up pages; attributes of any length may stand before the language."""
    pages = [f"<!doctype html><HTML data-x='{'y ' * 4000}' lang=\"de-AT\"><p>", "<html class=a><html lang=fr>", "<html><p lang=en>", "no tag", None]
    found = spark.createDataFrame(list(enumerate(pages)), "n int, html string").select("n", declared_language(F.col("html")).alias("lang"))
    assert [r.lang for r in found.orderBy("n").collect()] == ["de", "fr", None, None, None]
