"""Further questions about sales: margins, baskets, customer value, corrections, late lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.upsert import latest_by_key
from strata.plans import rules
from strata.plans.feed import MERGE_KEYS, MERGE_ORDER
from strata.session import scratch_path
from strata.sources.sinks import write_table
from strata.streaming.feed_stream import LATE_AFTER_DAYS, utc_date


def repeated_order_numbers(raw_sales: DataFrame) -> DataFrame:
    """Order numbers on more than one raw line, and the number of lines without one."""
    return (raw_sales.groupBy("sls_ord_num").agg(F.count(F.lit(1)).cast("long").alias("row_count"))
            .where((F.col("row_count") > 1) | F.col("sls_ord_num").isNull()))


def current_category_pairs(product_dim: DataFrame) -> DataFrame:
    """Category and subcategory pairs that current products use, by category."""
    return (product_dim.select("epx_category", "epx_sub_subcategory").distinct()
            .orderBy(F.col("epx_category").asc_nulls_last()))


def product_margins(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly sales, cost and margin per product, at the cost valid on the order date.

    Lines are first summed per product and day, so a popular product weighs one row a
    day in the join.  Each version is valid until the next one of its key starts, so a day
    meets one version at most.
    """
    costed = F.col("sls_sales_new").isNotNull() & F.col("sls_quantity").isNotNull()
    daily = (sales.where(F.col("sls_order_dt").isNotNull())
             .groupBy(F.col("sls_prd_key").alias("product_key"), "sls_order_dt")
             .agg(F.sum("sls_sales_new").alias("_sales"),
                  F.sum(F.when(costed, F.col("sls_sales_new"))).alias("_costed"),
                  F.sum(F.when(costed, F.col("sls_quantity"))).alias("_units")))
    following = Window.partitionBy("prd_key").orderBy("prd_start_dt", "prd_id")
    versions = products.select("prd_key", "prd_start_dt", F.col("prd_cost_coalesce").cast("long").alias("_cost"),
                               F.lead("prd_start_dt").over(following).alias("_until"))
    day = F.col("sls_order_dt")
    valid = ((F.col("product_key") == F.col("prd_key")) & (F.col("prd_start_dt") <= day)
             & (F.col("_until").isNull() | (day < F.col("_until"))))
    has_version = F.col("prd_key").isNotNull()
    return (daily.join(versions, valid, "left")
            .groupBy(F.year("sls_order_dt").cast("int").alias("order_year"), "product_key")
            .agg(F.sum("_sales").cast("long").alias("total_sales"),
                 F.sum(F.when(has_version, F.col("_costed"))).cast("long").alias("costed_sales"),
                 F.sum(F.when(has_version, F.col("_units") * F.col("_cost"))).cast("long").alias("total_cost"))
            .withColumn("gross_margin", F.col("costed_sales") - F.col("total_cost")))


def products_bought_together(raw_sales: DataFrame) -> DataFrame:
    """Pairs of products that share orders, with their lift over independent buying.

    A product counts once per order.  Pairs are formed within an order only, so their
    number depends on how many products an order has, not on how popular they are.
    """
    baskets = write_table(raw_sales.groupBy(F.col("sls_ord_num").alias("_order"))
                          .agg(F.collect_set("sls_prd_key").alias("products")),
                          scratch_path(raw_sales.sparkSession, "baskets"))
    orders = (baskets.select(F.explode("products").alias("product")).groupBy("product")
              .agg(F.count(F.lit(1)).cast("long").alias("_orders")))
    total = baskets.agg(F.count("_order")).scalar()
    pairs = (baskets.where(F.col("_order").isNotNull() & (F.size("products") > 1))
             .select("products", F.explode("products").alias("product_a"))
             .select("product_a", F.explode("products").alias("product_b")).where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).cast("long").alias("orders_together")))
    # One short row per product, so the many pairs stay where they are.
    first, second = (F.broadcast(orders.select(F.col("product").alias(f"product_{side}"), F.col("_orders").alias(f"orders_{side}")))
                     for side in "ab")
    return (pairs.join(first, "product_a").join(second, "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together").cast("double") * total / F.col("orders_a") / F.col("orders_b")).alias("lift")))


#: Orders from which a customer is a repeat buyer, and sales from which one is of high value.
REPEAT_ORDERS = 2
HIGH_VALUE_SALES = 5000


def rfm_segments(fact: DataFrame, as_of: dt.date = rules.AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per customer, each with its band."""
    today = F.lit(as_of)
    last = F.col("last_order")
    return (fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.max("order_date").alias("last_order"), F.countDistinct("order_number").cast("long").alias("frequency"),
                 F.sum("sales").cast("long").alias("monetary"))
            .select("customer_id", "last_order", F.datediff(today, last).cast("int").alias("recency_days"),
                    "frequency", "monetary",
                    F.when(last >= F.add_months(today, -12), "Active").otherwise("Lapsed").alias("recency_band"),
                    F.when(F.col("frequency") >= REPEAT_ORDERS, "Repeat").otherwise("Single").alias("frequency_band"),
                    F.when(F.col("monetary") >= HIGH_VALUE_SALES, "High").otherwise("Low").alias("monetary_band")))


def delivery_corrections(cleaned_sales: DataFrame, cleaned_feed: DataFrame) -> DataFrame:
    """Warehouse lines that deliveries replaced, with old and new values.

    Both sides have one row per key before they meet, however often a line repeats.
    """
    new = latest_by_key(cleaned_feed, MERGE_KEYS, [F.col(c) for c in MERGE_ORDER]).select(
        *MERGE_KEYS, F.col("sls_quantity").alias("new_quantity"), F.col("sls_sales_new").alias("new_sales"), "received_at")
    old = cleaned_sales.groupBy(*MERGE_KEYS).agg(
        F.count(F.lit(1)).cast("long").alias("old_lines"), F.sum("sls_quantity").cast("long").alias("old_quantity"),
        F.sum("sls_sales_new").cast("long").alias("old_sales"))
    return old.join(new, MERGE_KEYS).select(
        *MERGE_KEYS, "old_lines", "old_quantity", "old_sales", "new_quantity", "new_sales",
        (F.col("new_sales").cast("long") - F.col("old_sales")).alias("sales_change"), "received_at")


def late_line_trend(cleaned_feed: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per week of arrival the delivered lines and the share that came late."""
    arrived = utc_date("received_at")
    late = F.coalesce(F.col("sls_order_dt") < F.date_sub(arrived, late_after_days), F.lit(False))
    return (cleaned_feed.groupBy(F.trunc(arrived, "week").alias("arrival_week"))
            .agg(F.count(F.lit(1)).cast("long").alias("delivered_lines"), F.count_if(late).cast("long").alias("late_lines"))
            .withColumn("late_share", F.col("late_lines") / F.col("delivered_lines")))
