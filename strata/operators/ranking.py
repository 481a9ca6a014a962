"""Sorted limits and ranks over grouped totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _value_order(value: str, highest: bool):
    c = F.col(value)
    return c.desc_nulls_first() if highest else c.asc_nulls_last()


def top_k(df: DataFrame, value: str, label: str, k: int, highest: bool = True) -> DataFrame:
    """The ``k`` rows with the highest (or lowest) ``value``.

    NULL values come first when taking the highest and last when taking the
    lowest; ties are broken by ``label`` ascending with NULL last, so exactly
    ``min(k, rows)`` rows come back.  Spark plans this as a per-task top-k heap
    followed by a merge of ``k`` rows per task; nothing is sorted globally.
    """
    return df.orderBy(_value_order(value, highest), F.col(label).asc_nulls_last()).limit(k)


def with_gapped_rank(limited: DataFrame, value: str, label: str, highest: bool = True,
                     name: str = "rank") -> DataFrame:
    """Add a gapped rank by ``value`` alone to an already limited, small result.

    Ranking after the limit keeps the window to ``k`` rows; the groups ranked
    before any of the first ``k`` are all among them, so the ranks are exact.
    """
    w = Window.orderBy(_value_order(value, highest))
    return (limited.withColumn(name, F.rank().over(w).cast("long"))
            .orderBy(F.col(name), F.col(label).asc_nulls_last()))
