"""Joining rows whose periods overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def overlapping_periods(rows: DataFrame, key: str, row_id: str, start: str, end: str) -> DataFrame:
    """Pairs of rows of one ``key`` whose periods share at least one day.

    Periods include both dates; a NULL end means without end, and a period that ends before
    it starts holds no day.  Two periods overlap exactly when the one that starts later does
    so within the other.  Each period is therefore listed under the years it covers, and
    looks for others only under the year of its own start, so periods far apart never meet.

    Columns: the key, ``first_id`` (earlier start, then smaller id), ``second_id``,
    ``overlap_start`` and ``overlap_end``.
    """
    periods = rows.select(F.col(key).alias("key"), F.col(row_id).alias("id"), F.col(start).alias("start"),
                          F.col(end).alias("end")).where(
        F.col("start").isNotNull() & (F.col("end").isNull() | (F.col("end") >= F.col("start"))))
    last = periods.groupBy("key").agg(F.max(F.year("start")).alias("last_year"))
    years = F.explode(F.sequence(F.year("start"), F.least(F.coalesce(F.year("end"), "last_year"), "last_year")))
    covering = periods.join(last, "key").select("key", years.alias("year"), *[
        F.col(c).alias(f"first_{c}") for c in ("id", "start", "end")])
    starting = periods.withColumn("year", F.year("start"))
    earlier = (F.col("first_start") < F.col("start")) | (
        (F.col("first_start") == F.col("start")) & (F.col("first_id") < F.col("id")))
    within = F.col("first_end").isNull() | (F.col("start") <= F.col("first_end"))
    return covering.join(starting, ["key", "year"]).where(earlier & within).select(
        F.col("key").alias(key), "first_id", F.col("id").alias("second_id"),
        F.col("start").alias("overlap_start"), F.least("first_end", "end").alias("overlap_end"))
