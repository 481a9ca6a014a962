"""How customers behave over time: waits between orders and the order in which they buy."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.plans import rules
from strata.session import scratch_path
from strata.sources.sinks import write_table

#: A pattern is reported when at least one customer in so many follows it.
PATTERN_CUSTOMERS = 100


def time_to_next_order(fact: DataFrame, as_of: dt.date = rules.AS_OF) -> DataFrame:
    """Survival curve of the wait for a customer's next order, running waits included.

    Every day on which a customer ordered starts a wait.  It ends with their next such day,
    or is still running on the latest order date of all.  One row per number of days after
    which a wait ended: ``waiting`` waits lasted at least that long, ``ordered_again`` ended
    then, and ``still_waiting_share`` is the estimated share of longer waits.
    """
    dates = fact.where(F.col("customer_id").isNotNull() & (F.col("order_date") <= F.lit(as_of))).select(
        "customer_id", "order_date").distinct()
    following = F.lead("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    latest = dates.agg(F.max("order_date")).scalar()
    waits = dates.select("order_date", following.alias("next_date"), latest.alias("latest"))
    per_length = waits.groupBy(
        F.datediff(F.coalesce("next_date", "latest"), "order_date").alias("days")).agg(
        F.count(F.lit(1)).alias("waits"), F.count("next_date").alias("ordered_again"))
    # One row per number of days, so these windows hold no more rows than the history has days.
    longer = Window.orderBy(F.col("days").desc()).rowsBetween(Window.unboundedPreceding, 0)
    shorter = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    ended = per_length.withColumn("waiting", F.sum("waits").over(longer)).where(F.col("ordered_again") > 0)
    left = 1 - F.col("ordered_again") / F.col("waiting")
    return ended.select("days", "waiting", "ordered_again", F.product(left).over(shorter).alias("still_waiting_share"))


def next_purchase_patterns(sales: DataFrame, one_in: int = PATTERN_CUSTOMERS) -> DataFrame:
    """Products that customers buy one after another, on ever later days.

    A pattern has two or more products and any length, and at least one customer in
    ``one_in`` follows it.  ``next_share`` is the share of those who, having bought all but
    its last product in that order, went on to buy the last.  Repeated lines change nothing.
    """
    spark = sales.sparkSession
    days = (sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull())
            .groupBy("sls_cust_id", "sls_order_dt").agg(F.collect_set("sls_prd_key").alias("products")))
    in_order = F.array_sort(F.collect_list(F.struct("sls_order_dt", "products")))
    histories = write_table(days.groupBy("sls_cust_id").agg(in_order.alias("days"))
                            .select(F.transform("days", lambda d: d["products"]).alias("sequence")),
                            scratch_path(spark, "histories"))
    customers = histories.count()
    schema = "products array<string>, customers long, next_share double"
    if not customers:
        return spark.createDataFrame([], schema)
    # Half a customer less than the least number, so that rounding cannot raise it.
    least = -(-customers // one_in)
    miner = PrefixSpan(minSupport=(least - 0.5) / customers, maxPatternLength=2**31 - 1)
    found = miner.findFrequentSequentialPatterns(histories)
    one_each = found.where(F.forall("sequence", lambda products: F.size(products) == 1))
    patterns = write_table(one_each.select(F.flatten("sequence").alias("products"), F.col("freq").alias("customers")),
                           scratch_path(spark, "patterns"))
    shorter = patterns.select(F.col("products").alias("begun"), F.col("customers").alias("began"))
    return (patterns.where(F.size("products") > 1)
            .withColumn("begun", F.slice("products", 1, F.size("products") - 1)).join(shorter, "begun")
            .select("products", "customers", (F.col("customers") / F.col("began")).alias("next_share")))
