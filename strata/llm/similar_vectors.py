"""Near copies among embeddings, found by hashing to cells of the E8 lattice.

Random projections turn a vector into points of eight dimensions, each of which belongs
to the cell of its nearest E8 lattice point.  Close vectors mostly share a cell or lie in
neighbouring ones, so every vector is also filed in the cells that it nearly belongs to.
Vectors that meet in a cell are verified by their cosine.  The links of each connected
group are then counted among all its members.  Equal vectors are compared as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.buckets import forest_roots, place_in_blocks
from strata.llm.components import connected_components
from strata.llm.shingles import mix
from strata.llm.tables import read_table
from strata.llm.vectors import matrix, usable_vectors
from strata.session import checkpoint_dir

TABLES = 14
#: Lattice points that form one cell name; more of them make cells smaller.
POINTS = 2
#: Neighbouring cells of each lattice point in which a vector is filed too.
PROBES = 2
#: Lattice units in which the distance of two unit vectors is measured.
SCALE = 1.6
BLOCK_VECTORS = 512


def _shortest_vectors() -> np.ndarray:
    """The 240 steps from an E8 lattice point to its neighbours."""
    whole = [v for v in product((-1, 0, 1), repeat=8) if sum(map(abs, v)) == 2]
    half = [v for v in product((-0.5, 0.5), repeat=8) if sum(x < 0 for x in v) % 2 == 0]
    return np.array(whole + half, dtype=np.float64)


NEIGHBOURS = _shortest_vectors()


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """Nearest points with whole coordinates of even sum."""
    near = np.rint(points)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    rest = points[odd] - near[odd]
    worst = np.abs(rest).argmax(axis=1)
    near[odd, worst] += np.where(rest[np.arange(len(odd)), worst] >= 0, 1, -1)
    return near


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Nearest E8 lattice point of each row of eight coordinates."""
    whole, half = _nearest_even(points), _nearest_even(points - 0.5) + 0.5
    closer = ((points - half) ** 2).sum(axis=1) < ((points - whole) ** 2).sum(axis=1)
    return np.where(closer[:, None], half, whole)


def lattice_cells(vectors: np.ndarray, tables: int = TABLES, points: int = POINTS, probes: int = PROBES,
                  scale: float = SCALE) -> np.ndarray:
    """Names of the cells in which each unit vector is filed, its own cell first in each table."""
    size = vectors.shape[1]
    chance = np.random.Generator(np.random.PCG64(8))
    factors = chance.integers(1, 1 << 63, (points, 8), dtype=np.uint64) | np.uint64(1)
    out = []
    for table in range(tables):
        own, near = [], []
        for point in range(points):
            plane = chance.normal(size=(size, 8)) * (scale / 8 ** 0.5)
            placed = vectors @ plane
            cell = nearest_lattice_points(placed)
            toward = np.argpartition(-(placed - cell) @ NEIGHBOURS.T, probes - 1, axis=1)[:, :probes]
            name = lambda c, f=factors[point]: (np.rint(2 * c).astype(np.int64).view(np.uint64) * f).sum(axis=-1, dtype=np.uint64)
            own.append(name(cell))
            near.append(name(cell[:, None] + NEIGHBOURS[toward]))
        whole = sum(own)
        out.append(whole[:, None] + np.uint64(table))
        out += [(whole - o)[:, None] + n + np.uint64(table) for o, n in zip(own, near, strict=True)]
    return mix(np.concatenate(out, axis=1)).view(np.int64)


def _cells(vectors: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                rows = matrix(part.column("vector"))
                cells = lattice_cells(rows / np.linalg.norm(rows, axis=1, keepdims=True))
                offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * cells.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("label"), pa.ListArray.from_arrays(offsets, pa.array(cells.ravel()))],
                    names=["id", "label", "cells"])

    found = vectors.mapInArrow(run, "id long, label string, cells array<long>")
    # The label is part of a cell's name, so vectors of different labels never meet.
    return (found.select("id", "label", F.explode("cells").alias("cell"))
            .select("id", F.lit(0).alias("band"), F.xxhash64("label", "cell").alias("hash")).distinct())


def _links(group: pa.Table, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    rows = matrix(group.column("vector"))
    rows = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    ids = group.column("id").to_numpy()
    return ids, (rows @ rows.T >= similarity) & (ids[:, None] != ids[None, :])


def link_similar_vectors(table: DataFrame, similarity: float = 0.93, id_col: str = "vec_id",
                         vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``similarity``.

    Returns a row for each input row: the id, ``n_links`` (other vectors linked to it),
    ``component_id`` (smallest id reachable by links) and ``kept`` (whether that is the
    row itself).  Rows without a label, and vectors that are null, zero or hold null or
    non-finite components, link to nothing, and vectors of different lengths not to each
    other.  Ids are expected to be unique.
    """
    checkpoint_dir(table.sparkSession)
    vectors = usable_vectors(table.where(F.col(label_col).isNotNull()), id_col, vector_col,
                             F.col(label_col).cast("string").alias("label"))
    # Equal vectors have the same links, so one of them stands for all.
    classes = (vectors.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
               .withColumn("size", F.size("vector")).checkpoint())

    def roots(group: pa.Table) -> pa.Table:
        ids, linked = _links(group, similarity)
        some = linked.any(axis=1)
        return pa.table({"a": ids[some], "b": ids[forest_roots(linked)[some]]})

    def counts(group: pa.Table) -> pa.Table:
        ids, linked = _links(group, similarity)
        if group.column("left")[0] != group.column("right")[0]:
            block = group.column("block").to_numpy()
            linked &= block[:, None] != block[None, :]
        return pa.table({"id": ids, "links": linked @ group.column("copies").to_numpy()})

    rows = classes.select("id", "vector", "copies", "size")
    keys = ["size", "bucket", "left", "right"]
    met = place_in_blocks(_cells(classes), BLOCK_VECTORS)
    edges = met.join(rows, "id").groupBy(*keys).applyInArrow(roots, "a long, b long")
    components = connected_components(edges).checkpoint()
    groups = place_in_blocks(components.select(F.col("node").alias("id"), F.lit(0).alias("band"), F.col("component").alias("hash")),
                             BLOCK_VECTORS)
    links = (groups.join(rows, "id").groupBy(*keys).applyInArrow(counts, "id long, links long")
             .groupBy("id").agg(F.sum("links").alias("links")))
    linked = (classes.join(components.withColumnRenamed("node", "id"), "id", "left").join(links, "id", "left")
              .select("label", "vector", F.coalesce("component", "id").alias("component"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    found = vectors.join(linked, ["label", "vector"]).select("id", "component", "n_links")
    component = F.coalesce("component", "id")
    return (table.select(F.col(id_col).cast("long").alias("id")).join(found, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    component.alias("component_id"), (component == F.col("id")).alias("kept")))


def similar_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-copy groups of all embeddings: same label, cosine 0.93 or more."""
    return link_similar_vectors(read_table(spark, source_dir, "embeddings"))
