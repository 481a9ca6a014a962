"""Data-quality checks.  Each returns the offending rows, so an empty result passes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.dates import _plausible_int_date, impossible_int_date
from strata.functions.text import has_outer_spaces


def null_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is NULL, unchanged."""
    return df.where(F.col(key).isNull())


def duplicate_or_null_keys(df: DataFrame, key: str, count_name: str = "row_count") -> DataFrame:
    """Each key occurring on more than one row, and NULL when any row lacks the key.

    One aggregate: partial counts per task, then a shuffle of the per-key counts.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).cast("long").alias(count_name))
    return counts.where((F.col(count_name) > 1) | F.col(key).isNull())


def untrimmed_values(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """One row per table row and listed column whose value has outer spaces.

    Each table is read once; ``stack`` unpivots the listed columns.
    """
    parts = []
    for table, (df, cols) in tables.items():
        args = ", ".join(f"'{c}', `{c}`" for c in cols)
        long = df.selectExpr(f"stack({len(cols)}, {args}) as (column_name, value)")
        parts.append(long.where(has_outer_spaces(F.col("value")))
                     .select(F.lit(table).alias("table_name"), "column_name", "value"))
    return reduce(DataFrame.unionByName, parts)


def negative_or_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL or below 0."""
    return df.where(F.col(col).isNull() | (F.col(col) < 0))


def is_implausible_int_date(col: str) -> Column:
    """Whether a non-NULL integer date is 0, negative or not 8 characters long."""
    return F.col(col).isNotNull() & ~_plausible_int_date(F.col(col))


def implausible_int_dates(df: DataFrame, col: str, shown: Sequence[str]) -> DataFrame:
    """Rows whose integer date is 0, negative or not 8 characters long.

    A NULL value is not flagged.  The ``shown`` columns are returned with 0 as NULL.
    """
    return df.where(is_implausible_int_date(col)).select(*[F.nullif(F.col(s), F.lit(0)).alias(s) for s in shown])


def impossible_int_dates(df: DataFrame, cols: Sequence[str],
                         keep: Sequence[str] = ()) -> DataFrame:
    """One row per 8-digit integer date that is no calendar day (such as 20230230).

    Output: the ``keep`` columns, ``column_name`` and the raw ``value``.  The table
    is read once; ``stack`` turns the date columns into rows.
    """
    args = ", ".join(f"'{c}', `{c}`" for c in cols)
    long = df.selectExpr(*[f"`{k}`" for k in keep],
                         f"stack({len(cols)}, {args}) as (column_name, value)")
    return long.where(impossible_int_date(F.col("value")))


def is_date_order_violation(first: str, later: Sequence[str]) -> Column:
    """Whether ``first`` is missing or after any of the ``later`` dates."""
    cond = F.col(first).isNull()
    for c in later:
        cond = cond | F.coalesce(F.col(first) > F.col(c), F.lit(False))
    return cond


def date_order_violations(df: DataFrame, first: str, later: Sequence[str]) -> DataFrame:
    """Rows with ``first`` missing, or after any of the ``later`` dates.

    A comparison with a NULL later date is no violation.
    """
    return df.where(is_date_order_violation(first, later))


def dates_out_of_range(df: DataFrame, col: str, lo: dt.date | str,
                       hi: dt.date | str) -> DataFrame:
    """Rows whose date is before ``lo`` or after ``hi``; NULL is not flagged."""
    c = F.col(col)
    return df.where((c < F.lit(lo).cast("date")) | (c > F.lit(hi).cast("date")))


def orphan_rows(child: DataFrame, fk: str, parent: DataFrame, pk: str,
                null_aware: bool = True) -> DataFrame:
    """Child rows whose ``fk`` matches no parent ``pk``.

    ``null_aware=True`` follows SQL ``NOT IN``: a child with a NULL key is never
    returned, and nothing is returned when the parent keys contain a NULL.
    Rather than broadcasting the parent (which ``NOT IN`` would do), a plain anti
    join runs on the non-NULL keys, so the parent can be as large as the child;
    whether the parent holds a NULL key is a scalar subquery evaluated once.
    ``null_aware=False`` ignores NULL parent keys.
    """
    keys = parent.select(F.col(pk).alias("_pk"))
    non_null = keys.where(F.col("_pk").isNotNull()).distinct()
    orphans = (child.where(F.col(fk).isNotNull())
               .join(non_null, F.col(fk) == F.col("_pk"), "left_anti"))
    if not null_aware:
        return orphans
    null_parents = keys.where(F.col("_pk").isNull()).agg(F.count(F.lit(1))).scalar()
    return orphans.where(null_parents == 0)


def key_fanout(df: DataFrame, key: str, count_name: str = "row_count") -> DataFrame:
    """Key values (NULL as one value) that occur on more than one row."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).cast("long").alias(count_name))
    return counts.where(F.col(count_name) > 1)


def distinct_pairs(df: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct combinations of two columns."""
    return df.select(a, b).distinct()


def version_history(df: DataFrame, key: str, start: str, keep: Sequence[str],
                    next_name: str = "next_start_dt") -> DataFrame:
    """For keys with several rows: each row with the next row's start beside it."""
    by_key = Window.partitionBy(key)
    ordered = by_key.orderBy(F.col(start).asc_nulls_first())
    return (df.select(*keep, F.lead(start).over(ordered).alias(next_name),
                      F.count(F.lit(1)).over(by_key).alias("_versions"))
            .where(F.col("_versions") > 1).drop("_versions"))


def count_violations(checks: Mapping[str, DataFrame], name: str = "check_name",
                     count_name: str = "violations") -> DataFrame:
    """One row per check with the number of rows it returns (0 included)."""
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias(count_name))
             .select(F.lit(check).alias(name), count_name)
             for check, df in checks.items()]
    return reduce(DataFrame.unionByName, parts)

