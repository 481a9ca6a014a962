"""Similarity join of texts by the Jaccard index of their word shingles.

MinHash banding finds candidates: a shuffle on band hashes brings together texts that
agree on a whole band, and every such pair is then verified on its full shingle sets.
Texts with the same shingles form one class and go through the join once.  Buckets of
any size are handled in square blocks, so no task holds more than two blocks of texts
and no list of pairs is ever written: each block returns counts and a spanning forest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.buckets import forest_roots, place_in_blocks
from strata.llm.components import connected_components
from strata.llm.shingles import mix, shingle_hashes
from strata.llm.tables import read_table, slices
from strata.session import checkpoint_dir

#: Texts of one bucket that a block holds; a task compares two blocks at most.
BLOCK_TEXTS = 256


def choose_bands(similarity: float, recall: float, most_hashes: int = 128) -> tuple[int, int]:
    """Bands and rows a band that find a pair of this similarity with this probability.

    More rows leave fewer false candidates, so the most rows are taken for which the
    needed bands stay within ``most_hashes`` hash functions.
    """
    best = None
    for rows in range(1, most_hashes + 1):
        agree = similarity ** rows
        bands = 1 if agree >= 1 else math.ceil(math.log(1 - recall) / math.log(1 - agree))
        if bands * rows > most_hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError("no banding reaches this recall with so few hashes")
    return best


def _hash_factors(count: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, count, dtype=np.uint64) | np.uint64(1)


def sketch_texts(texts: pa.Array, width: int, bands: int, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text two sums that identify its shingles, and a hash for each band.

    Texts without words get zeros.
    """
    shingles, first = shingle_hashes(texts, width)
    full = np.flatnonzero(np.diff(first))
    sums = np.zeros((2, len(texts)), dtype=np.uint64)
    signature = np.zeros((len(texts), bands), dtype=np.uint64)
    if len(full):
        starts = first[full]
        sums[0, full] = np.add.reduceat(shingles, starts)
        sums[1, full] = np.add.reduceat(mix(shingles), starts)
        for k, factor in enumerate(_hash_factors(bands * rows)):
            smallest = np.minimum.reduceat((shingles * factor) >> np.uint64(16), starts)
            band = signature[full, k // rows]
            signature[full, k // rows] = mix(band ^ (smallest + np.uint64(k)))
    return sums[0].view(np.int64), sums[1].view(np.int64), signature.view(np.int64)


def _sketches(docs: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                one, two, signature = sketch_texts(part.column("text"), width, bands, rows)
                empty = ~signature.any(axis=1)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(one) + 1, dtype=np.int32) * bands), pa.array(signature.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(one, mask=empty), pa.array(two, mask=empty), lists],
                    names=["id", "set1", "set2", "bands"])

    return docs.mapInArrow(sketch, "id long, set1 long, set2 long, bands array<long>")


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sets (sorted, without repeats) share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    keep = shared[column]
    owner, column = owner[keep], (np.cumsum(shared) - 1)[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.float64)
    width = max(64, (1 << 21) // len(sets))
    for low in range(0, int(shared.sum()), width):
        begin, end = np.searchsorted(column, [low, low + width])
        part = np.zeros((len(sets), width), dtype=np.float32)
        part[owner[begin:end], column[begin:end] - low] = 1
        total += part @ part.T
    return total


def _verifier(width: int, similarity: float):
    def verify(group: pa.Table) -> pa.Table:
        ids = group.column("id").to_numpy()
        texts = group.column("text").combine_chunks()
        shingles, first = shingle_hashes(texts, width)
        sets = [np.unique(shingles[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
        sizes = np.array([len(s) for s in sets], dtype=np.float64)
        common = common_counts(sets)
        linked = common / (sizes[:, None] + sizes[None, :] - common) >= similarity
        np.fill_diagonal(linked, False)
        roots = forest_roots(linked)
        # A pair counts in the first band it shares, and between blocks only across them.
        counted = linked.copy()
        band, block = group.column("band")[0].as_py(), group.column("block").to_numpy()
        signature = np.stack(group.column("bands").to_numpy())
        for earlier in range(band):
            counted &= signature[:, None, earlier] != signature[None, :, earlier]
        if group.column("left")[0] != group.column("right")[0]:
            counted &= block[:, None] != block[None, :]
        links = counted @ group.column("copies").to_numpy()
        some = linked.any(axis=1)
        return pa.table({"id": ids[some], "links": links[some].astype(np.int64), "root": ids[roots[some]]})

    return verify


def join_similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                       similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Link texts whose sets of ``width``-word shingles have at least this Jaccard index.

    Returns a row for each input row: the id, ``class_id`` (smallest id with the same
    shingles), ``n_links`` (other rows linked to it, copies included), ``component_id``
    (smallest id reachable by links) and ``kept`` (whether that is the row itself).

    Letter case is ignored.  ``recall`` is the chance to find a pair right at the
    threshold; closer pairs are found more surely, and copies always.  A text without
    words (null, empty, blank) links to nothing.  A text shorter than a shingle counts
    as one shingle.  Rows are expected to have distinct ids; a repeated row counts as one
    more copy, and rows without an id are left out.  Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    bands, rows = choose_bands(similarity, recall)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.lower(text_col).alias("text")).where("id is not null")
    sketches = _sketches(texts, width, bands, rows).checkpoint()
    classes = (sketches.where("set1 is not null").groupBy("set1", "set2")
               .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("bands").alias("bands"))).checkpoint()
    blocks = place_in_blocks(classes.select("id", F.posexplode("bands").alias("band", "hash")), BLOCK_TEXTS).checkpoint()
    wanted = classes.join(blocks.select("id").distinct(), "id", "left_semi").select("id", "copies", "bands")
    # A repeated id may come with several texts; one of them stands for the class.
    known = texts.join(wanted, "id").groupBy("id").agg(
        F.first("text").alias("text"), F.first("copies").alias("copies"), F.first("bands").alias("bands"))
    found = (blocks.join(known, "id").groupBy("bucket", "left", "right")
             .applyInArrow(_verifier(width, similarity), "id long, links long, root long")
             .checkpoint())
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    resolved = (classes.drop("bands").join(links, "id", "left")
                .join(components.withColumnRenamed("node", "id"), "id", "left")
                .select("set1", "set2", F.col("id").alias("class_id"),
                        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component", "id").alias("component_id")))
    return (sketches.select("id", F.coalesce("set1", "id").alias("set1"), "set2").join(resolved, ["set1", "set2"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"),
                    (F.coalesce("component_id", "id") == F.col("id")).alias("kept")))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word shingles, similarity 0.8 or more."""
    return join_similar_texts(read_table(spark, source_dir, "documents"))
