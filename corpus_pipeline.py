"""From raw documents to packed training sequences, in four stages.

Texts without an identifiable language go first, then all but one of each group of near
copies.  Personal data in what is left is replaced by surrogates, and the result is
tokenized and packed.  Each stage is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.language_id import UNDETERMINED, identify_languages, train_on
from strata.llm.packing import pack_documents
from strata.llm.private_data import replace_private, surrogate_key
from strata.llm.similar_texts import join_similar_texts
from strata.llm.tables import corpus_session, read_table
from strata.session import checkpoint_dir, scratch_path

#: A text whose windows' likeliest languages are less probable than this on average has none.
LEAST_LANGUAGE_SCORE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop texts without letters and texts in no identifiable language.

    Texts in several languages stay.  If no document is labelled with its language, nothing
    can be identified, and all texts with letters stay.
    """
    corpus_session(spark)
    model = train_on(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model, by_window=True)
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return found.where(known).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, the one with the smallest document id.

    Ids may repeat or be missing, so rows are told apart by a number of their own.
    """
    corpus_session(spark)
    checkpoint_dir(spark)
    rows = docs.withColumn("__row", F.monotonically_increasing_id()).checkpoint()
    groups = join_similar_texts(rows, "__row").select("__row", "component_id").join(rows.select("__row", "doc_id"), "__row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row"))
    kept = groups.groupBy("component_id").agg(first["__row"].alias("__row")).select("__row")
    return rows.join(kept, "__row", "left_semi").select(*docs.columns)


def hide_private_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data by surrogates and count the characters anew."""
    corpus_session(spark)
    replaced = replace_private(docs, surrogate_key(spark))
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    corpus_session(spark)
    return pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near_copies", drop_near_copies),
    ("private_data", hide_private_data),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    docs = read_table(spark, source_dir, "documents")
    folder = scratch_path(spark, "pipeline")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
