"""Distributed row numbering agrees with a brute-force ranking, also under heavy skew."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from strata.operators.numbering import number_rows, surrogate_key


def _rows(n: int, seed: int = 7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # Half of all rows share the NULL group, and many rows are exact copies.
        group = None if rnd.random() < 0.5 else rnd.randint(1, 20)
        rows.append((group, rnd.choice([None, 1, 2, 3]), rnd.choice(["a", "b", None])))
    return rows


def _check_ranks(rows, key_of):
    by_group: dict = {}
    for r in rows:
        by_group.setdefault(r[0], []).append(r)
    for members in by_group.values():
        numbers = sorted(r[-1] for r in members)
        assert numbers == list(range(1, len(members) + 1))
        ordered = sorted(members, key=lambda r: r[-1])
        keys = [key_of(r) for r in ordered]
        assert keys == sorted(keys), "numbers must follow the sort order"


def _order_key(r):
    # asc nulls last on v, then desc nulls last on s, as in the test order below
    v, s = r[1], r[2]
    return ((v is None, v if v is not None else 0),
            (s is None, tuple(-ord(ch) for ch in s) if s is not None else ()))


def test_grouped_numbering_matches_brute_force(spark):
    data = _rows(3000)
    df = spark.createDataFrame(data, "g long, v long, s string")
    out = number_rows(df, [F.col("v").asc_nulls_last(), F.col("s").desc_nulls_last()],
                      "rn", partition_by=["g"], num_partitions=7)
    rows = [tuple(r) for r in out.collect()]
    assert len(rows) == len(data)
    _check_ranks(rows, _order_key)


def test_surrogate_key_is_one_to_n_in_order(spark):
    data = _rows(2000, seed=3)
    df = spark.createDataFrame(data, "g long, v long, s string")
    out = surrogate_key(df, [F.col("g").asc_nulls_last(), F.col("v").asc_nulls_last()], "k")
    rows = out.collect()
    assert sorted(r.k for r in rows) == list(range(1, len(data) + 1))
    ordered = sorted(rows, key=lambda r: r.k)
    keys = [((r.g is None, r.g or 0), (r.v is None, r.v or 0)) for r in ordered]
    assert keys == sorted(keys)


def test_numbering_does_not_depend_on_partition_count(spark):
    data = [(1, i % 5, "x") for i in range(500)] + [(None, 0, "y")] * 300
    df = spark.createDataFrame(data, "g long, v long, s string")
    results = []
    for parts in (1, 3, 11):
        out = number_rows(df, [F.col("v").asc()], "rn", partition_by=["g"], num_partitions=parts)
        results.append(sorted((r.g is None, r.g, r.v, r.rn) for r in out.collect()))
    assert results[0] == results[1] == results[2]
