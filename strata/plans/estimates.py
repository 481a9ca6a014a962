"""Estimates that trade exactness for bounded memory: distinct counts, percentiles,
frequent items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import month_start

#: Size of the distinct-count sketch: 2**18 HyperLogLog registers of 4 bits
#: (128 KB once dense; far less while a month has few buyers).  Its relative
#: standard error is 1.04 / 2**9, about 0.2 %, so a 2 % error is about ten
#: standard errors away.
BUYERS_LG_K = 18

#: Accuracy of the percentile sketch: rank error at most 1 / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_buyers_by_month(fact: DataFrame, lg_k: int = BUYERS_LG_K) -> DataFrame:
    """Estimated distinct buying customers per calendar month.

    One HyperLogLog sketch per month is built partially in every task and merged
    after the shuffle, so memory per month is fixed however many customers buy.
    Sketches of months can also be stored and merged later into quarters or years.
    """
    return (fact.where(F.col("order_date").isNotNull())
            .groupBy(month_start("order_date").alias("order_month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k))
                 .cast("double").alias("buyers")))


def order_values(fact: DataFrame) -> DataFrame:
    """One row per order: its value (sum of sales) and its year (earliest order date)."""
    orders = (fact.where(F.col("order_number").isNotNull())
              .groupBy("order_number")
              .agg(F.sum("sales").alias("order_value"),
                   F.min("order_date").alias("_first")))
    return (orders.where(F.col("order_value").isNotNull() & F.col("_first").isNotNull())
            .select("order_number", "order_value", F.year("_first").alias("order_year")))


def order_value_percentiles(fact: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Exact order count and estimated median, 90th and 99th percentile of order value per year.

    Each estimate is an actual order value whose rank is within ``1 / accuracy``
    of the target fraction (a mergeable quantile sketch per year).
    """
    pct = F.percentile_approx("order_value", [0.5, 0.9, 0.99], accuracy)
    per_year = order_values(fact).groupBy("order_year").agg(
        F.count(F.lit(1)).cast("long").alias("orders"), pct.alias("_p"))
    return per_year.select(
        "order_year", "orders",
        F.col("_p")[0].cast("double").alias("p50"),
        F.col("_p")[1].cast("double").alias("p90"),
        F.col("_p")[2].cast("double").alias("p99"))


def frequent_products(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all order lines, with their share.

    Line counts per product key are combined inside each task before the shuffle,
    so the exchange carries one row per key and task; the shares are exact, which
    is within any error an approximate frequent-items sketch would allow.
    """
    keyed = fact.where(F.col("sales_product_key").isNotNull())
    counts = keyed.groupBy("sales_product_key").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    return (counts.where(F.col("_n") >= F.lit(min_share) * total)
            .select("sales_product_key", (F.col("_n") / total).alias("line_share")))
