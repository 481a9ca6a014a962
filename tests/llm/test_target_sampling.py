"""Sampling towards a target: equal to a plain computation over all rows."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from strata.llm import target_sampling as ts
from strata.llm.word_features import WordFeatures

COLUMNS = "doc_id long, text string"


def plain_features(text: str | None) -> list[int]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain_sample(docs: list[tuple], target: list[str]) -> dict:
    corpus = Counter(f for _, text in docs for f in plain_features(text))
    wanted = Counter(f for text in target for f in plain_features(text))
    s, t = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in range(10_000)}
    rows = []
    for doc_id, text in docs:
        features = plain_features(text)
        weight = sum(gain[f] for f in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(features), weight, score))
    able = sorted((-score, doc_id) for doc_id, n, _, score in rows if n >= 39)
    ranks = {doc_id: at for at, (_, doc_id) in enumerate(able[:25 * len(able) // 100], 1)}
    return {row[0]: (*row[1:], ranks.get(row[0])) for row in rows}


def test_equals_plain_computation(spark, small_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    docs += [(-1, None), (-2, ""), (-3, "É x1 " * 50), (-4, "one " * 19), (-5, "one " * 20)]
    target = [r.text for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()]
    frame = spark.createDataFrame(docs, COLUMNS).selectExpr("*", "'x' AS score", "0 AS weight")
    found = ts.sample_by_target(frame, spark.createDataFrame([(t,) for t in target], "text string"))
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found.collect()} == plain_sample(docs, target)


def test_ties_repeated_rows_and_missing_ids(spark):
    """Equal rows share a score; exactly the share is drawn, the smaller ids first."""
    text = "a b c d e f g h i j k l m n o p q r s t"
    docs = spark.createDataFrame([(5, text)] * 8 + [(None, text)] * 4, COLUMNS)
    target = spark.createDataFrame([], "text string")
    rows = ts.sample_by_target(docs, target, percent=50).collect()
    assert sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3, 4, 5, 6] and len(rows) == 12
    assert ts.sample_by_target(docs.limit(0), target).count() == 0
    assert all(r["rank"] is None for r in ts.sample_by_target(docs, target, percent=0).collect())


@pytest.mark.parametrize("piece", [1, 7, 1 << 20])
def test_pieces_of_a_long_text_hold_the_features_of_the_whole(piece):
    text = "One two  three, " * 40 + "é" * 50 + " end"
    features = WordFeatures(ts.FEATURES.separators, 10_000, lower_ascii=True, piece_bytes=piece)
    found = [f for part in features.pieces(text.encode()) for f in part.tolist()]
    assert Counter(found) == Counter(plain_features(text))


def test_cutoff_by_counting(spark):
    values = [3, -7, 3, 9, 0, 3, 12]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    for k in range(1, 8):
        assert ts.least_of_greatest(rows, rows.v, k) == sorted(values, reverse=True)[k - 1]
