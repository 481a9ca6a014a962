"""Vector links and neighbours against brute force, and vectors that take no part."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm.nearest_vectors import chi_square_quantile, nearest_by_inner_product, nearest_embeddings
from strata.llm.similar_vectors import NEIGHBOURS, link_similar_vectors, nearest_lattice_points

SCHEMA = "vec_id long, embedding array<float>, label int, score int"


def _table(spark, rows: list[tuple]):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], label, 0)
                                  for i, v, label in rows], SCHEMA)


def _made_up_vectors(count: int = 900, size: int = 24) -> list[tuple]:
    """Random vectors of any length, copies of them that drift away, and unusable ones."""
    chance = np.random.default_rng(2)
    rows = []
    for at in range(count):
        if at % 3 and at > 20:
            vector = np.array(rows[-1][1]) + chance.normal(size=size) * 0.3 * (at % 2)
        else:
            vector = chance.normal(size=size) * chance.uniform(0.5, 2)
        rows.append((at, vector.astype(np.float32).tolist(), at % 4 if at % 50 else None))
    odd = [None, [0] * size, [None, *[1] * (size - 1)], [float("nan")] * size, [float("inf")] * size, [1, 2], []]
    return rows + [(5000 + k, v, 1) for k, v in enumerate(odd)]


def _brute_links(rows: list[tuple], similarity: float) -> dict:
    usable = [r for r in rows if r[0] < 5000 and r[2] is not None]
    ids, label = np.array([r[0] for r in usable]), np.array([r[2] for r in usable])
    unit = np.array([r[1] for r in usable], dtype=np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= similarity) & (label[:, None] == label[None, :])
    root = ids.copy()
    while True:
        new = np.where(linked, root[None, :], 10 ** 9).min(axis=1)
        if (new == root).all():
            break
        root = new
    out = {r[0]: (0, r[0], True) for r in rows}
    return out | {int(i): (int(n) - 1, int(r), bool(r == i)) for i, n, r in zip(ids, linked.sum(axis=1), root, strict=True)}


def test_links_equal_those_of_all_pairs(spark):
    rows = [(i, v, None if label is None else 0) for i, v, label in _made_up_vectors()]
    found = link_similar_vectors(_table(spark, rows)).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == _brute_links(rows, 0.93)


def test_lattice_decoding_finds_the_nearest_point():
    points = np.random.default_rng(1).normal(size=(500, 8)) * 3
    cells = nearest_lattice_points(points)
    own = ((points - cells) ** 2).sum(axis=1)
    beside = ((points[:, None] - cells[:, None] - NEIGHBOURS) ** 2).sum(axis=2).min(axis=1)
    assert len(NEIGHBOURS) == 240 and (own <= beside + 1e-9).all() and own.max() <= 1 + 1e-9


def _recall(found: list, ids: np.ndarray, vectors: np.ndarray, queries: list[int], count: int) -> float:
    hits = 0
    by_query = {q: [r for r in found if r.query_id == q] for q in queries}
    for query in queries:
        at = int(np.flatnonzero(ids == query)[0])
        scores = (vectors * vectors[at]).sum(axis=1)
        order = [ids[k] for k in np.lexsort((ids, -scores)) if k != at][:count]
        rows = sorted(by_query[query], key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, min(count, len(ids) - 1) + 1))
        assert [(-r.score, r.vec_id) for r in rows] == sorted((-r.score, r.vec_id) for r in rows)
        hits += len(set(order) & {r.vec_id for r in rows})
    return hits / (count * len(queries))


def test_neighbours_of_vectors_of_any_length(spark):
    rows = _made_up_vectors()
    found = nearest_by_inner_product(_table(spark, rows), F.col("vec_id") % 30 == 0).collect()
    usable = [r for r in rows if r[0] < 5000]
    ids, vectors = np.array([r[0] for r in usable]), np.array([r[1] for r in usable], dtype=np.float64)
    assert _recall(found, ids, vectors, list(range(0, 900, 30)), 20) >= 0.9


def test_neighbours_of_the_embeddings(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").toPandas()
    vectors = np.stack(table["embedding"].to_numpy()).astype(np.float64)
    found = nearest_embeddings(spark, f"{data_root}/sf0.1").collect()
    ids = table["vec_id"].to_numpy()
    assert _recall(found, ids, vectors, [int(i) for i in ids if i % 20 == 0], 20) >= 0.9


def test_few_equal_and_no_vectors(spark):
    same = _table(spark, [(k, [1, 1], 0) for k in range(60)])
    found = nearest_by_inner_product(same, F.col("vec_id") == 0, count=5).collect()
    assert [(r.rank, r.vec_id) for r in found] == [(k, k) for k in range(1, 6)]
    assert nearest_by_inner_product(same.limit(3), F.lit(True), count=5).count() == 6
    assert {(r.n_links, r.component_id) for r in link_similar_vectors(same).collect()} == {(59, 0)}
    none = same.where("vec_id < 0")
    assert nearest_by_inner_product(none, F.lit(True)).count() == link_similar_vectors(none).count() == 0


def test_vectors_of_equal_length_are_compared(spark):
    rows = [(k, [1, k], 0) for k in range(1, 5)] + [(10, [1, 2, 3], 0), (11, [1, 2, 3], 0), (12, [2, 4, 6.1], 0), (13, [5], 0)]
    links = {r.vec_id: (r.n_links, r.component_id) for r in link_similar_vectors(_table(spark, rows)).collect()}
    assert links[10] == links[11] == links[12] == (2, 10) and links[13] == (0, 13) and links[1][1] == 1
    found = nearest_by_inner_product(_table(spark, rows), F.col("vec_id").isin(4, 10, 13), count=5)
    assert [tuple(r)[:3] for r in found.orderBy("query_id", "rank").collect()] == [
        (4, 1, 3), (4, 2, 2), (4, 3, 1), (10, 1, 12), (10, 2, 11)]


def test_links_of_copies_and_near_copies(spark):
    """Made-up groups: equal vectors, others close to them, and equal ones under another label."""
    rows = [(i, v, None if label is None else 0) for i, v, label in _made_up_vectors(120)]
    rows += [(1000 + 200 * n + i, v, label) for n in range(3) for i, v, label in rows[:120]]
    rows += [(3000 + i, v, 1) for i, v, _ in rows[:40]]
    found = link_similar_vectors(_table(spark, rows)).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == _brute_links(rows, 0.93)


def test_chi_square_quantile():
    assert chi_square_quantile(0.95, 10) == pytest.approx(18.307, abs=1e-3)
