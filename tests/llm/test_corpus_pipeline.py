"""Stages pass on the columns of documents, and their decisions take effect."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_on_documents(spark, small_dir):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    known = spark.read.parquet(f"{small_dir}/documents.parquet")
    text = known.where("length(text) > 500").first().text
    odd = [(9001, text + " mail ann@b.example.com", "en", "s", 1), (9002, text + " mail ann@b.example.com", "en", "s", 1),
           (9003, None, "en", "s", None), (9004, "?", None, None, 1), (9005, "", None, None, 0)]
    docs = known.union(spark.createDataFrame(odd, known.schema)).checkpoint()
    *filters, packing = corpus_pipeline.STAGES
    ids = []
    for _, stage in filters:
        columns = docs.columns
        docs = stage(spark, docs, small_dir).checkpoint()
        assert docs.columns == columns
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert not ids[0] & {9003, 9004, 9005} and {9001, 9002} <= ids[0]
    assert 9002 not in ids[1] and ids[1] == ids[2] and len(ids[1]) > 100
    assert docs.where("contains(text, 'ann@b') or n_chars != length(text)").count() == 0
    packed = packing[1](spark, docs, small_dir)
    assert {r.doc_id for r in packed.collect()} == ids[2]
    assert packing[1](spark, docs.limit(0), small_dir).count() == 0


def test_texts_in_several_languages_and_unlabelled_texts_stay(spark, small_dir):
    known = spark.read.parquet(f"{small_dir}/documents.parquet")
    parts = [r.part for r in known.where("length(text) > 512 and lang is not null").groupBy("lang")
             .agg(F.expr("min(substring(text, 1, 512))").alias("part")).collect()]
    assert len(parts) > 2
    docs = known.union(spark.createDataFrame([(9001, "".join(parts), None, "s", 1), (9002, "?", None, "s", 1)], known.schema))
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, small_dir).where("doc_id > 9000").collect()} == {9001}
    unlabelled = docs.where("doc_id > 9000").withColumn("lang", F.lit(None).cast("string"))
    assert [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, unlabelled, small_dir).collect()] == [9001]


def test_one_row_of_each_group_of_copies_stays(spark, small_dir):
    copied, other = "one two three four five six seven eight", "a text of its own that nothing else here repeats"
    rows = [(7, copied), (7, copied), (3, copied), (None, copied), (None, copied), (7, other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, small_dir).collect()
    assert sorted(tuple(r) for r in kept) == [(3, copied), (7, other)]
