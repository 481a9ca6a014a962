"""Held-out accuracy, and texts without a language."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.llm.language_id import document_languages, identify_languages, train, train_on


def test_held_out_documents(spark, medium_dir):
    truth = spark.read.parquet(f"{medium_dir}/documents.parquet").where("length(text) > 20").select("doc_id", "lang")
    found = document_languages(spark, medium_dir).join(truth, "doc_id").where("held_out and lang is not null").collect()
    assert len(found) > 100 and sum(r.lang == r.lang_pred for r in found) / len(found) > 0.98
    assert all(0 <= r.score <= 1 for r in found)


def test_whole_text_counts(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    german = docs.where("lang = 'de' and length(text) > 1000").first().text
    french = docs.where("lang = 'fr' and length(text) > 1000").first().text
    rows = [(1, german[:500] + french[:900] * 20), (2, french[:500] + german[:900] * 20), (None, None), (4, ""), (5, "12 ?!"), (5, "12 ?!")]
    mixed = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, score string")
    found = [(r.lang_pred, r.score) for r in identify_languages(mixed, train_on(docs)).collect()]
    assert [lang for lang, _ in found[:2]] == ["fr", "de"] and found[2:] == [("und", 0.0)] * 4


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in identify_languages(docs, train_on(docs)).collect()] == ["und"]
    assert identify_languages(docs.where(F.lit(False)), train([("ab", "x"), ("cd", "y")], epochs=1)).count() == 0
