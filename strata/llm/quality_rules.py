"""Keeping documents of good quality: fixed rules, then a comparison with trusted texts.

The fixed rules drop texts that are very short or mostly repeat themselves.  Every other
text gets a score: the mean, over its hashed words and word pairs, of the log ratio between
their frequency in trusted texts and in the whole corpus.  Texts below a threshold are
dropped.  The threshold is the one that best tells good from bad documents among labelled
ones that took no part in counting.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import corpus_session, read_table, slices
from strata.llm.target_sampling import bucket_gains, weigh_documents
from strata.llm.word_features import WordFeatures

#: Words are divided by ASCII white space, so case and punctuation tell texts apart.
FEATURES = WordFeatures(rb"\x20\x09-\x0D", buckets=1 << 18)
LEAST_WORDS = 50
#: Texts with a larger share of words in repeated windows are dropped.
MOST_REPEATED_PERCENT = 50
#: Most labelled documents that are learned from; their ids and labels are sent to all tasks.
EXAMPLES = 50_000
#: Every so many-th labelled document sets the threshold instead of being counted.
HELD_OUT = 5

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_WHITE = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[str]) -> int:
    """Words that lie in a window of three words found more than once in the list."""
    if len(words) < 4:
        return 0
    codes = pd.factorize(np.array(words, dtype=object))[0].astype(np.int64)
    pairs = np.unique(codes[:-1] * len(codes) + codes[1:], return_inverse=True)[1]
    _, window, found = np.unique(pairs[:-1] * len(codes) + codes[2:], return_inverse=True, return_counts=True)
    repeated = found[window] > 1
    inside = np.zeros(len(codes), dtype=bool)
    for shift in range(3):
        inside[shift:len(repeated) + shift] |= repeated
    return int(inside.sum())


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """The numbers named in :data:`COUNTS` of one text."""
    words = _WORD.findall(text)
    lines = text.split("\n")
    with_words = [line for line in lines if line.strip(_WHITE)] if len(lines) > 1 else []
    return (len(words), len(text) - sum(map(text.count, _WHITE)), sum(map(text.count, _SYMBOLS)),
            len(with_words) - len(set(with_words)), repeated_words(words))


def count_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts of :func:`text_counts` to every row; a null text counts as empty."""
    kept = [c for c in docs.columns if c not in COUNTS]
    schema = docs.select(*kept).schema
    for name in COUNTS:
        schema = schema.add(name, "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "__text"):
                found = [text_counts(text or "") for text in part.column("__text").to_pylist()]
                sums = np.array(found, dtype=np.int64).reshape(-1, len(COUNTS))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *map(pa.array, sums.T.copy())],
                                                 names=schema.names)

    return docs.select(*kept, F.col(text_col).alias("__text")).mapInArrow(run, schema)


@dataclass(frozen=True)
class QualityModel:
    """Log ratios per bucket, and the lowest score of a good text; none without examples."""

    gains: np.ndarray
    threshold: int | None


def best_threshold(good: dict[int, int], bad: dict[int, int]) -> int | None:
    """The lowest score to keep, given how many good and bad texts have each score.

    It maximises the share of good texts kept plus the share of bad ones dropped, and is
    the lowest such value.  None without examples of both kinds.
    """
    all_good, all_bad = sum(good.values()), sum(bad.values())
    if not all_good or not all_bad:
        return None
    best, threshold, lost, dropped = 0.0, None, 0, 0
    for score in sorted(good.keys() | bad.keys()):
        gained = dropped / all_bad - lost / all_good
        if gained > best:
            best, threshold = gained, score
        lost += good.get(score, 0)
        dropped += bad.get(score, 0)
    return threshold


def fit_quality(docs: DataFrame, labels: DataFrame, features: WordFeatures = FEATURES,
                most_examples: int = EXAMPLES) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1, ``toxic`` 0 or 1) and all documents.

    Documents of quality 1 that are not toxic are trusted.  The corpus side counts every
    document.  The trusted side and the threshold use ``most_examples`` labelled documents,
    those with the smallest hashes of their ids.  Null labels are ignored.
    """
    known = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(
        (F.min("quality") == 1).alias("__good"), (F.max(F.coalesce("toxic", F.lit(0))) == 1).alias("__toxic"))
    chosen = known.where(~F.col("__toxic") | ~F.col("__good")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_examples)
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT == 0
    gains = bucket_gains(features.count(docs), features.count(examples.where(F.col("__good") & ~held_out)))
    scored = weigh_documents(examples.where(held_out), gains, features, keep=["__good"])
    long_enough = scored.where(F.col("n_features") >= 2 * LEAST_WORDS - 1)
    # One row per distinct score, and scores are whole thousandths within a fixed range.
    spread = long_enough.groupBy("__good", "weight").count().collect()
    by_kind = [{r["weight"]: r["count"] for r in spread if r["__good"] is good} for good in (True, False)]
    return QualityModel(gains, best_threshold(*by_kind))


def judge_documents(docs: DataFrame, model: QualityModel, features: WordFeatures = FEATURES) -> DataFrame:
    """Add the counts of every text, ``base_failed``, ``quality_score`` and ``kept``.

    Whole texts count; null and empty ones fail the fixed rules.  Equal texts get equal
    verdicts.  A model without threshold keeps all that pass the fixed rules.  Columns that
    already have one of these names are replaced.
    """
    added = ["base_failed", "quality_score", "kept", "n_features", "weight"]
    counted = count_texts(docs.drop(*added))
    scored = weigh_documents(counted, model.gains, features)
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    good = F.lit(True) if model.threshold is None else F.col("weight") >= model.threshold
    return scored.select(*counted.columns, failed.alias("base_failed"), F.col("weight").alias("quality_score"),
                         (~failed & good).alias("kept"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, score and verdict of every document."""
    corpus_session(spark)
    docs = read_table(spark, source_dir, "documents")
    model = fit_quality(docs, read_table(spark, source_dir, "labels"))
    judged = judge_documents(docs.select("doc_id", "text"), model)
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "quality_score")
