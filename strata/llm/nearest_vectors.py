"""Approximate nearest neighbours by stable projections, a kd-tree and a chi-square test.

Gaussian projections to a few dimensions shrink or stretch a squared distance by a factor
that has a chi-square distribution.  A kd-tree serves the projected points in order of
their distance from a query, and the true distance of each is verified.  The search ends
once any point still unseen would be among the neighbours only with small probability.

The top of the tree deals the points to cells.  A query first searches the cell it falls
in; the distance reached there tells which other cells can still hold neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tables import read_table
from strata.llm.vectors import matrix, usable_vectors
from strata.session import checkpoint_dir

#: Projected dimensions; even, so that the chi-square distribution has a closed form.
DIMENSIONS = 10
#: Chance that a true neighbour has been seen when the search ends.
CONFIDENCE = 0.97
CELL_POINTS = 16384
#: More points make larger cells, not more; a large cell is searched in parts.
MOST_CELLS = 4096
#: The cells are laid out on about so many points.
SAMPLE_POINTS = 20_000
LEAF_POINTS = 256
QUERY_BLOCK = 16384


def chi_square_quantile(share: float, dimensions: int) -> float:
    """Value below which this share of a chi-square distribution of even dimension lies."""
    def below(x: float) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))

    low, high = 0.0, 1e3
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < share else (low, middle)
    return high


def split_points(points: np.ndarray, leaf: int) -> list[np.ndarray]:
    """Rows of each kd-tree leaf, halving along the widest dimension down to ``leaf`` rows."""
    todo, leaves = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= leaf:
            leaves.append(rows)
            continue
        own = points[rows]
        order = np.argpartition(own[:, np.ptp(own, axis=0).argmax()], len(rows) // 2)
        todo += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return leaves


def box_distances(query: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of a point from each box."""
    return (np.maximum(0, np.maximum(low - query, query - high)) ** 2).sum(axis=1)


class LocalIndex:
    """A kd-tree over the points of one part of a cell."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, places: np.ndarray, norm: float):
        leaves = split_points(places, LEAF_POINTS)
        order = np.concatenate(leaves)
        ends = np.cumsum([len(rows) for rows in leaves]).tolist()
        self.bounds = list(zip([0, *ends], ends, strict=False))
        # Leaves lie one after the other, so each is read in one go.
        self.ids, self.vectors, self.norm = ids[order], vectors[order], norm
        self.rough = self.vectors.astype(np.float32)
        self.low = np.array([places[rows].min(axis=0) for rows in leaves])
        self.high = np.array([places[rows].max(axis=0) for rows in leaves])
        self.limit = chi_square_quantile(CONFIDENCE, places.shape[1])

    def search(self, own_id: int, query: np.ndarray, place: np.ndarray, count: int, bound: float) -> list[tuple[float, int]]:
        """Best ``(score, id)`` found, best first; ``bound`` is a score known to be reached."""
        away = box_distances(place, self.low, self.high)
        order = np.argsort(away, kind="stable")
        length = query @ query
        rough_query = query.astype(np.float32)
        # More than single precision can be off.
        slack = 1e-6 * len(query) * (self.norm * length) ** 0.5
        ids, scores = np.empty(0, dtype=np.int64), np.empty(0)
        for leaf, distance in zip(order.tolist(), away[order].tolist(), strict=True):
            # Squared distance of the worst neighbour so far, in the space of the projections.
            if distance > self.limit * (max(0.0, self.norm + length - 2 * bound) + 1e-9):
                break
            begin, end = self.bounds[leaf]
            rows = np.flatnonzero(self.rough[begin:end] @ rough_query >= bound - slack)
            if not len(rows):
                continue
            rows += begin
            # Summed row by row, so equal vectors get equal scores wherever they stand.
            found = (self.vectors[rows] * query).sum(axis=1)
            keep = (found >= bound) & (self.ids[rows] != own_id)
            ids, scores = np.concatenate([ids, self.ids[rows][keep]]), np.concatenate([scores, found[keep]])
            if len(ids) > count:
                best = np.lexsort((ids, -scores))[:count]
                ids, scores = ids[best], scores[best]
            if len(ids) == count:
                bound = max(bound, float(scores.min()))
        best = np.lexsort((ids, -scores))
        return list(zip(scores[best].tolist(), ids[best].tolist(), strict=True))


def _projection(size: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(3)).normal(size=(size + 1, DIMENSIONS))


def _place(vectors: np.ndarray, norm: float | None) -> np.ndarray:
    """Projected points.  One more coordinate makes all stored vectors equally long, so the
    nearest ones have the largest inner product; queries (``norm`` None) have 0 there."""
    more = np.zeros(len(vectors)) if norm is None else np.sqrt(np.maximum(0, norm - (vectors ** 2).sum(axis=1)))
    return np.column_stack([vectors, more]) @ _projection(vectors.shape[1])


def nearest_by_inner_product(table: DataFrame, is_query: Column, count: int = 20, id_col: str = "vec_id",
                             vector_col: str = "embedding") -> DataFrame:
    """For each row chosen by ``is_query`` the ``count`` other rows of largest inner product.

    Returns ``(query_id, rank, <id>, score)``, ranks from 1, equal scores by smaller id.  All
    rows are searched, though a neighbour can be missed with a probability of about
    ``1 - CONFIDENCE``.  Vectors that are null, zero or hold null or non-finite components
    take no part, and those of another length than the query's are not among its
    neighbours.  Ids are expected to be unique.
    """
    spark = table.sparkSession
    checkpoint_dir(spark)
    vectors = usable_vectors(table, id_col, vector_col, F.coalesce(is_query, F.lit(False)).alias("asks"))
    lengths = vectors.where("asks").select(F.size("vector")).distinct().toPandas().iloc[:, 0].tolist()
    found = [_nearest_of_length(vectors.where(F.size("vector") == length), count) for length in sorted(lengths)]
    nothing = spark.createDataFrame([], "query_id long, rank int, id long, score double")
    return reduce(DataFrame.union, found or [nothing]).withColumnRenamed("id", id_col)


def _nearest_of_length(vectors: DataFrame, count: int) -> DataFrame:
    """The same for ``vectors(id, vector, asks)`` of one length, some of which ask."""
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    total, asking, norm = vectors.agg(F.count("*"), F.count_if("asks"), F.max(squares)).first()
    wanted = F.col("query_id"), F.col("score").desc(), F.col("id")
    cells = min(MOST_CELLS, max(1, -(-total // CELL_POINTS)))
    sample = vectors.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < (1 << 30) * min(1.0, SAMPLE_POINTS / total))
    drawn = matrix(sample.select("vector").toArrow().column("vector"))
    drawn = _place(drawn, norm) if len(drawn) else np.zeros((1, DIMENSIONS))
    centres = np.array([drawn[rows].mean(axis=0) for rows in split_points(drawn, -(-len(drawn) // cells))])

    def place(asks: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    places = _place(matrix(batch.column("vector")), None if asks else norm)
                    nearest = ((centres ** 2).sum(axis=1) - 2 * places @ centres.T).argmin(axis=1)
                    offsets = pa.array(np.arange(len(places) + 1, dtype=np.int32) * DIMENSIONS)
                    yield pa.RecordBatch.from_arrays(
                        [*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(places.ravel())), pa.array(nearest)],
                        names=["id", "vector", "place", "cell"])
        return run

    schema = "id long, vector array<double>, place array<double>, cell long"
    points = vectors.select("id", "vector").mapInArrow(place(False), schema)
    sizes = points.groupBy("cell").agg(
        F.count("*").alias("size"), *[F.min(F.col("place")[k]).alias(f"low{k}") for k in range(DIMENSIONS)],
        *[F.max(F.col("place")[k]).alias(f"high{k}") for k in range(DIMENSIONS)]).toPandas()
    low, high = (sizes[[f"{side}{k}" for k in range(DIMENSIONS)]].to_numpy() for side in ("low", "high"))
    names, parts = sizes["cell"].to_numpy(), -(-sizes["size"].to_numpy() // CELL_POINTS)
    blocks = -(-asking // QUERY_BLOCK)
    part_of = F.create_map(*[F.lit(int(x)) for pair in zip(names, parts, strict=True) for x in pair])
    dealt = (points.withColumn("part", F.pmod(F.xxhash64("id"), part_of[F.col("cell")]))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    queries = (vectors.where("asks").select("id", "vector").mapInArrow(place(True), schema)
               .withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")))
    limit = chi_square_quantile(CONFIDENCE, DIMENSIONS)

    def search(points: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(points) and len(queries):
            index = LocalIndex(points.column("id").to_numpy(), matrix(points.column("vector")), matrix(points.column("place")), norm)
            for own, vector, at, bound in zip(queries.column("id").to_pylist(), matrix(queries.column("vector")),
                                              matrix(queries.column("place")), queries.column("bound").to_pylist(), strict=True):
                out += [(own, other, score) for score, other in index.search(own, vector, at, count, bound)]
        kinds = (pa.int64(), pa.int64(), pa.float64())
        columns = zip(*out, strict=True) if out else ([], [], [])
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["query_id", "id", "score"])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each query to all parts of the cells that its bound leaves open."""
        for batch in batches:
            rows, cell, part = [], [], []
            vectors = matrix(batch.column("vector"))
            for row, (vector, at, bound) in enumerate(zip(vectors, matrix(batch.column("place")), batch.column("bound").to_pylist(), strict=True)):
                reach = max(0.0, norm + vector @ vector - 2 * bound) + 1e-9
                for k in np.flatnonzero(box_distances(at, low, high) <= limit * reach):
                    for p in range(parts[k]):
                        rows.append(row), cell.append(names[k]), part.append(p)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c).take(pa.array(rows, pa.int64())) for c in ("id", "vector", "place", "block", "bound")],
                 pa.array(cell, pa.int64()), pa.array(part, pa.int64())], names=["id", "vector", "place", "block", "bound", "cell", "part"])

    def run(asked: DataFrame) -> DataFrame:
        keys = ["cell", "part", "block"]
        return dealt.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id long, id long, score double")

    nothing = F.lit(-1e300)
    first = run(queries.withColumn("bound", nothing).withColumn("part", F.lit(0).cast("long")))
    # A cell with too few points gives no bound, and its queries go everywhere.
    bounds = first.groupBy("query_id").agg(F.when(F.count("*") >= count, F.min("score")).alias("bound"))
    asked = (queries.drop("cell").join(bounds.withColumnRenamed("query_id", "id"), "id", "left")
             .withColumn("bound", F.coalesce("bound", nothing))
             .mapInArrow(spread, "id long, vector array<double>, place array<double>, block int, bound double, cell long, part long"))
    ranked = run(asked).withColumn("rank", F.row_number().over(Window.partitionBy(wanted[0]).orderBy(*wanted[1:])))
    return ranked.where(F.col("rank") <= count).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_by_inner_product(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)
