"""Period aggregates, running totals and period-over-period comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, order_col: str, value: str, name: str) -> DataFrame:
    """Add the running sum of ``value`` in ``order_col`` order.

    Meant for period tables (one row per month or year): the window has no
    partition, so the input must be small, which a period table is.
    """
    w = Window.orderBy(F.col(order_col).asc()).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(name, F.sum(value).over(w))


def previous_value(df: DataFrame, group: Sequence[str], order_col: str, value: str,
                   name: str) -> DataFrame:
    """Add the ``value`` of the previous row of the same group in ``order_col`` order.

    Gaps are skipped: the previous row is the latest earlier one that exists.
    Groups are entities such as products or categories, each with one row per
    period, so the window partitions stay small.
    """
    w = Window.partitionBy(*group).orderBy(F.col(order_col).asc())
    return df.withColumn(name, F.lag(value).over(w))
