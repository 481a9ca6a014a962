"""Handling of repeated keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.numbering import number_rows


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL key values that occur on more than one row.

    An aggregate rather than a window: partial counts are combined before the
    shuffle, so a hot key never sits in one task.
    """
    return (df.where(F.col(key).isNotNull()).groupBy(key).count()
            .where(F.col("count") > 1).select(key))


def drop_repeated_keys(df: DataFrame, key: str, keep: str = "none",
                       order: Sequence[Column] = ()) -> DataFrame:
    """Handle rows whose non-NULL key occurs more than once; NULL keys always stay.

    ``keep="none"`` removes every copy, the first one included.  The list of
    repeated keys is usually small, so adaptive execution broadcasts it and the
    big side is not shuffled at all.  ``keep="first"`` keeps, per key, the row
    greatest in ``order`` (see :func:`latest_per_key`).
    """
    if keep == "none":
        return df.join(repeated_keys(df, key), key, "left_anti")
    if keep == "first":
        if not order:
            raise ValueError("keep='first' needs an order")
        return df.where(F.col(key).isNull()).unionByName(latest_per_key(df, key, order))
    raise ValueError(f"keep must be 'none' or 'first', not {keep!r}")


def latest_per_key(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """One row per non-NULL ``key``: the row that is greatest in ``order``.

    ``order`` is compared as a struct, so NULL fields rank lowest.  Implemented as
    a ``max_by`` aggregate: it combines partially before the shuffle, so one key
    with many rows costs no more than many keys with few.
    """
    cols = [c for c in df.columns]
    picked = (df.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_row")))
    return picked.select(*[F.col("_row")[c].alias(c) for c in cols])


def rank_within_groups(df: DataFrame, key: str, order: Sequence[Column],
                       name: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... within each ``key`` group (NULL keys form one group).

    Exact copies take consecutive numbers.  Uses distributed numbering, so a group
    holding a large share of the table is still split over many tasks.
    """
    return number_rows(df, order, name, partition_by=[key])
