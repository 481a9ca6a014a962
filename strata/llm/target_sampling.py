"""Sampling documents by how much they resemble a target collection of texts.

Texts are compared as bags of hashed word and word-pair features.  A document's weight is
the mean log ratio, over its features, of the target's and the corpus's frequency.  Adding
Gumbel noise to the weights and taking the highest sums draws a sample in which documents
appear in proportion to their importance, without replacement.

The cutoff of the sample is found by bisection: each step counts the rows above a candidate,
so no sort of the whole table is needed, and only the drawn rows are ordered.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import corpus_session, read_table, slices
from strata.llm.word_features import WordFeatures
from strata.operators.numbering import number_rows
from strata.session import checkpoint_dir

#: Words are runs of ASCII digits and letters and of all characters beyond ASCII.
FEATURES = WordFeatures(rb"\x00-\x2F\x3A-\x60\x7B-\x7F", buckets=10_000, lower_ascii=True)
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7
#: Stands for a missing id, so that it comes last among equal scores.
_LAST_ID = (1 << 63) - 1


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Floored thousandths of the log ratio of smoothed frequencies, per bucket."""
    size = len(corpus)
    in_corpus, in_target = int(corpus.sum()) + size, int(target.sum()) + size
    return np.array([math.floor(1000 * math.log((t + 1) * in_corpus / ((s + 1) * in_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, features: WordFeatures, text_col: str = "text",
                    keep: list[str] | None = None) -> DataFrame:
    """Add ``n_features`` and ``weight``, the floored mean gain of a text's features (0 without any)."""
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("n_features", "weight")]
    schema = docs.select(*kept).schema.add("n_features", "long").add("weight", "long")

    def weigh(text: bytes | None) -> tuple[int, int]:
        count = total = 0
        for piece in features.pieces(text or b""):
            count += len(piece)
            total += int(gains[piece].sum())
        return count, total // count if count else 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "__text"):
                found = [weigh(text) for text in part.column("__text").cast(pa.binary()).to_pylist()]
                sums = np.array(found, dtype=np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(sums[:, 0]), pa.array(sums[:, 1])], names=schema.names)

    return docs.select(*kept, F.col(text_col).alias("__text")).mapInArrow(run, schema)


def noisy_score(weight: Column, doc_id: Column, seed: int) -> Column:
    """The weight plus Gumbel noise in thousandths that depends only on the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    return weight + F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))


def least_of_greatest(rows: DataFrame, value: Column, k: int) -> int:
    """The ``k``-th greatest whole number of a column, found by counting alone.

    Each step halves the range that holds it with one exact count.  ``k`` is at least 1 and
    at most the number of rows.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        middle = low + (high - low + 1) // 2
        if rows.where(value >= middle).count() >= k:
            low = middle
        else:
            high = middle - 1
    return low


def sample_by_target(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, seed: int = SEED,
                     id_col: str = "doc_id", text_col: str = "text", features: WordFeatures = FEATURES,
                     keep: list[str] | None = None) -> DataFrame:
    """Draw ``percent`` of the documents, preferring those that resemble ``target``.

    Adds ``n_features``, ``weight``, ``score`` and ``rank`` (1 for the best drawn document,
    null for those not drawn) to every row; columns of these names are replaced.  Whole texts
    count.  The share is taken of the documents with :data:`LEAST_WORDS` words or more and
    rounded down.  Equal scores go to the smaller id, a missing id last; rows equal in both
    are drawn in any order, but never more rows than the share.  Null and empty texts have no
    features and weight 0.  An empty target gives every bucket the same chance.
    """
    checkpoint_dir(docs.sparkSession)
    gains = bucket_gains(features.count(docs, text_col), features.count(target, text_col))
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("score", "rank")]
    if id_col not in kept:
        kept.append(id_col)
    scored = weigh_documents(docs, gains, features, text_col, kept)
    scored = scored.withColumn("score", noisy_score(F.col("weight"), F.col(id_col), seed)).checkpoint()

    # A text of w words has w words and w - 1 pairs of neighbours.
    eligible = scored.where(F.col("n_features") >= 2 * LEAST_WORDS - 1)
    wanted = eligible.count() * percent // 100
    no_rank = F.lit(None).cast("long").alias("rank")
    if not wanted:
        return scored.select("*", no_rank)
    score, doc_id = F.col("score"), F.coalesce(F.col(id_col), F.lit(_LAST_ID))
    cutoff = least_of_greatest(eligible, score, wanted)
    tied = eligible.where(score == cutoff)
    last_id = -1 - least_of_greatest(tied, -1 - doc_id, wanted - eligible.where(score > cutoff).count())
    drawn = (F.col("n_features") >= 2 * LEAST_WORDS - 1) & (
        (score > cutoff) | ((score == cutoff) & (doc_id <= last_id)))
    ranked = number_rows(scored.where(drawn), [score.desc(), doc_id.asc()], "rank")
    return (ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
            .unionByName(scored.where(~drawn).select("*", no_rank)))


def documents_like_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quarter of the documents, those that resemble the benchmark texts preferred."""
    corpus_session(spark)
    docs = read_table(spark, source_dir, "documents")
    drawn = sample_by_target(docs, read_table(spark, source_dir, "benchmark"), keep=["doc_id"])
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
