"""Splitting buckets of rows that are compared with each other into blocks of bounded size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def place_in_blocks(members: DataFrame, block_rows: int) -> DataFrame:
    """Place ``members(id, band, hash)`` into pairs of blocks.

    Rows that agree on band and hash share a bucket.  Of buckets with the same members
    only the one of the first band is kept, and a row alone in its bucket is left out.  A
    bucket of n blocks gives n(n+1)/2 groups ``(bucket, left, right)``, each of which holds
    the rows of one or two blocks.  Returns ``(bucket, band, left, right, block, id)``.
    """
    buckets = (members.groupBy("band", "hash")
               .agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("x"),
                    F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y"))
               .where("size > 1")
               .groupBy("size", "x", "y").agg(F.min(F.struct("band", "hash")).alias("at"))
               .select("at.band", "at.hash", "size"))
    count = F.ceil(F.col("size") / block_rows)
    return (members.join(buckets, ["band", "hash"])
            .withColumn("block", F.pmod(F.xxhash64("id"), count))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), count - 1)))
            .select(F.xxhash64("band", "hash").alias("bucket"), "band", F.least("block", "other").alias("left"),
                    F.greatest("block", "other").alias("right"), "block", "id"))


def forest_roots(linked: np.ndarray) -> np.ndarray:
    """For each node of an adjacency matrix the first node of its component."""
    count = len(linked)
    roots = np.arange(count)
    while True:
        near = np.where(linked, roots[None, :], count).min(axis=1)
        new = np.minimum(roots, near)
        new = new[new]
        if (new == roots).all():
            return roots
        roots = new
