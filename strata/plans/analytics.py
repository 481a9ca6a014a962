"""Analytics over the gold layer: profiles, breakdowns, trends, rankings and cohorts.

Every function takes gold (or silver) DataFrames and returns a DataFrame.  Group-bys
aggregate partially before their shuffle, and windows only run over small period or
entity tables, never over fact rows.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import (month_start, normalize_country, round_ratio, scaled_ratio,
                              whole_months, year_start)
from strata.operators.ranking import top_k, with_gapped_rank
from strata.operators.timeseries import previous_value, running_sum
from strata.plans import rules
from strata.plans.silver import maintenance_label
from strata.session import scratch_path
from strata.sources.sinks import write_table

#: Digits kept behind the point of each period's mean price before the running mean.
MEAN_DIGITS = 18


def _dated(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("order_date").isNotNull())


def _measures():
    return [F.sum("sales").cast("long").alias("total_sales"),
            F.sum("quantity").cast("long").alias("total_quantity"),
            F.countDistinct("customer_id").cast("long").alias("total_customers")]


# -- value domains and profiles ------------------------------------------------------

def country_value_domain(raw_locations: DataFrame) -> DataFrame:
    """Each distinct raw country value beside its cleaned form."""
    return (raw_locations.select(F.col("cntry").alias("raw_country")).distinct()
            .select("raw_country",
                    normalize_country("raw_country", rules.COUNTRY).alias("country")))


def category_value_domain(raw_categories: DataFrame) -> DataFrame:
    """Distinct category, subcategory and maintenance values with the maintenance label."""
    return (raw_categories.select("cat", "subcat", "maintenance").distinct()
            .withColumn("maintenance_label", maintenance_label("maintenance")))


def order_date_span(fact: DataFrame) -> DataFrame:
    """First and last order date and the whole months between them."""
    span = fact.agg(F.min("order_date").alias("earliest_date"),
                    F.max("order_date").alias("latest_date"))
    return span.withColumn("date_range",
                           whole_months("earliest_date", "latest_date").cast("int"))


def birthday_span(customers: DataFrame) -> DataFrame:
    """Oldest and youngest birthday and the span in fractional years (months / 12)."""
    span = customers.agg(F.min("birthday").alias("earliest_bdate"),
                         F.max("birthday").alias("latest_bdate"))
    return span.withColumn(
        "bdate_range", whole_months("earliest_bdate", "latest_bdate").cast("double") / 12.0)


def quantity_totals(fact: DataFrame) -> DataFrame:
    """Total units and the number of lines with a quantity."""
    return fact.agg(F.sum("quantity").cast("long").alias("total_quantity"),
                    F.count("quantity").cast("long").alias("quantity_count"))


def average_price(fact: DataFrame) -> DataFrame:
    """Unweighted mean repaired price, rounded half away from zero to 2 decimals."""
    return fact.agg(F.sum("filtered_price").alias("_s"), F.count("filtered_price").alias("_n")
                    ).select(round_ratio("_s", "_n", 2).alias("average_price"))


def entity_counts(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Count and distinct count of orders (fact), product names and customer ids."""
    def counts(df: DataFrame, entity: str, col: str) -> DataFrame:
        return df.agg(F.count(col).cast("long").alias("total"),
                      F.countDistinct(col).cast("long").alias("distinct_total")
                      ).select(F.lit(entity).alias("entity"), "total", "distinct_total")
    return (counts(fact, "orders", "order_number")
            .unionByName(counts(products, "products", "product_name"))
            .unionByName(counts(customers, "customers", "customer_id")))


def customers_by_country(customers: DataFrame) -> DataFrame:
    """Distinct customers per country (NULL is one country)."""
    return customers.groupBy("country").agg(
        F.countDistinct("customer_id").cast("long").alias("total_customers"))


def customers_by_gender(customers: DataFrame) -> DataFrame:
    """Distinct customers per gender."""
    return customers.groupBy("gender").agg(
        F.countDistinct("customer_id").cast("long").alias("total_customers"))


def products_by_category(products: DataFrame) -> DataFrame:
    """Distinct current products per category."""
    return products.groupBy("epx_category").agg(
        F.countDistinct("product_key").cast("long").alias("total_products"))


def average_cost_by_category(products: DataFrame) -> DataFrame:
    """Mean product cost per category, missing costs counted as 0, 2 decimals."""
    return products.groupBy("epx_category").agg(
        round_ratio(F.sum("product_cost"), F.count("product_cost"), 2).alias("avg_cost"))


# -- breakdowns ----------------------------------------------------------------------

def revenue_by_category(fact: DataFrame) -> DataFrame:
    """Total sales per category."""
    return fact.groupBy("epx_category").agg(F.sum("sales").cast("long").alias("total_revenue"))


def revenue_by_customer(fact: DataFrame) -> DataFrame:
    """Total sales per customer, largest first (NULL first)."""
    return (fact.groupBy("customer_id", "first_name", "last_name")
            .agg(F.sum("sales").cast("long").alias("total_revenue"))
            .orderBy(F.col("total_revenue").desc_nulls_first(),
                     F.col("customer_id").asc_nulls_last()))


def quantity_by_country(fact: DataFrame) -> DataFrame:
    """Total units per country, largest first (NULL first)."""
    return (fact.groupBy("country").agg(F.sum("quantity").cast("long").alias("total_quantity"))
            .orderBy(F.col("total_quantity").desc_nulls_first(),
                     F.col("country").asc_nulls_last()))


def sales_by_year(fact: DataFrame) -> DataFrame:
    """Sales, units and distinct customers per calendar year (dated lines)."""
    return (_dated(fact).groupBy(F.year("order_date").alias("order_year"))
            .agg(*_measures()).orderBy("order_year"))


def sales_by_month_of_year(fact: DataFrame) -> DataFrame:
    """Sales, units and distinct customers per month number, pooled across years."""
    return (_dated(fact).groupBy(F.month("order_date").alias("order_month"))
            .agg(*_measures()).orderBy("order_month"))


def sales_by_month(fact: DataFrame) -> DataFrame:
    """Sales, units and distinct customers per calendar month (first day of month)."""
    return (_dated(fact).groupBy(month_start("order_date").alias("order_month"))
            .agg(*_measures()).orderBy("order_month"))


def country_category_revenue(fact: DataFrame) -> DataFrame:
    """Sales, units and distinct orders per year, country and category."""
    return (_dated(fact)
            .groupBy(F.year("order_date").alias("order_year"), "country", "epx_category")
            .agg(F.sum("sales").cast("long").alias("total_sales"),
                 F.sum("quantity").cast("long").alias("total_quantity"),
                 F.countDistinct("order_number").cast("long").alias("total_orders")))


# -- trends --------------------------------------------------------------------------

def _period(grain: str):
    if grain == "month":
        return month_start("order_date")
    if grain == "year":
        return year_start("order_date")
    raise ValueError(f"grain must be 'month' or 'year', not {grain!r}")


def running_total(fact: DataFrame, grain: str = "month") -> DataFrame:
    """Sales per period (first day as ``order_date``) and their running total."""
    periods = (_dated(fact).groupBy(_period(grain).alias("order_date"))
               .agg(F.sum("sales").cast("long").alias("total_sales")))
    return running_sum(periods, "order_date", "total_sales", "running_total_sales"
                       ).orderBy("order_date")


def running_average(fact: DataFrame, grain: str = "month") -> DataFrame:
    """Running total of sales plus the running mean of each period's mean price.

    Each period's mean price is kept as a whole number of 1e-18 units, the running
    mean adds those exactly, and only the final value is rounded (half away from
    zero, 2 decimals).  A sum that is short of a half by no more than the means were
    rounded counts as that half.  Periods without a price are skipped.
    """
    periods = (_dated(fact).groupBy(_period(grain).alias("order_date"))
               .agg(F.sum("sales").cast("long").alias("total_sales"),
                    F.sum("filtered_price").alias("_price_sum"),
                    F.count("filtered_price").alias("_price_n")))
    unit = F.lit(10 ** MEAN_DIGITS).cast("decimal(20,0)")
    whole = F.call_function("div", F.col("_price_sum"), F.nullif("_price_n", F.lit(0)))
    rest = scaled_ratio(F.col("_price_sum") - whole * F.col("_price_n"), "_price_n", MEAN_DIGITS)
    periods = periods.withColumn("_mean", (whole.cast("decimal(17,0)") * unit + rest).cast("decimal(38,0)"))
    w = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    total, count = F.sum("_mean").over(w), F.count("_mean").over(w)
    out = periods.select(
        "order_date", "total_sales",
        F.sum("total_sales").over(w).cast("long").alias("running_total_sales"),
        round_ratio((total + F.signum(total).cast("int") * count).cast("decimal(38,0)"),
                    (count * unit).cast("decimal(38,0)"), 2).alias("running_average_sales"))
    return out.orderBy("order_date")


def product_year_over_year(fact: DataFrame) -> DataFrame:
    """Yearly sales per product against the product's mean year and its previous year."""
    yearly = (_dated(fact)
              .groupBy(year_start("order_date").alias("order_year"), "product_name")
              .agg(F.sum("sales").cast("long").alias("current_sales")))
    per_product = Window.partitionBy("product_name")
    total = F.sum("current_sales").over(per_product)
    years = F.count("current_sales").over(per_product)
    cur = F.col("current_sales")
    out = previous_value(yearly, ["product_name"], "order_year", "current_sales",
                         "previous_year_sales")
    out = out.select(
        "order_year", "product_name", "current_sales",
        round_ratio(total, years, 2).alias("avg_sales"),
        round_ratio(cur * years - total, years, 2).alias("diff"),
        "previous_year_sales")
    diff, prev_diff = F.col("diff"), F.col("current_sales") - F.col("previous_year_sales")
    return (out.select(
        "order_year", "product_name", "current_sales", "avg_sales", "diff",
        F.when(diff > 0, "ABOVE AVG").when(diff < 0, "BELOW AVG").otherwise("AVG")
        .alias("below_above"),
        "previous_year_sales",
        prev_diff.cast("long").alias("prev_diff"),
        F.when(prev_diff > 0, "INCREASE").when(prev_diff < 0, "DECREASE")
        .otherwise("NO CHANGE").alias("prev_diff_commentary"))
        .orderBy(F.col("product_name").asc_nulls_last(), "order_year"))


def category_year_over_year(fact: DataFrame) -> DataFrame:
    """Yearly sales per category against its previous year with sales, with growth %."""
    yearly = (_dated(fact)
              .groupBy(F.year("order_date").alias("order_year"), "epx_category")
              .agg(F.sum("sales").cast("long").alias("current_sales")))
    out = previous_value(yearly, ["epx_category"], "order_year", "current_sales",
                         "previous_year_sales")
    prev_diff = (F.col("current_sales") - F.col("previous_year_sales")).cast("long")
    return out.select(
        "order_year", "epx_category", "current_sales", "previous_year_sales",
        prev_diff.alias("prev_diff"),
        round_ratio(prev_diff.cast("decimal(38,0)") * 100, F.col("previous_year_sales"), 2).alias("growth_pct"))


def category_share(fact: DataFrame) -> DataFrame:
    """Sales per category and its share of all sales in percent (2 decimals).

    The overall total is a window over the per-category totals: one row per
    category of the fixed category lookup (plus NULL), so the fact is aggregated
    once and the window stays tiny.
    """
    totals = fact.groupBy("epx_category").agg(F.sum("sales").cast("long").alias("total_sales"))
    overall = F.sum("total_sales").over(Window.partitionBy()).cast("long")
    return (totals.withColumn("overall_sales", overall)
            .withColumn("percent_cat",
                        round_ratio(F.col("total_sales").cast("decimal(38,0)") * 100, F.col("overall_sales"), 2)))


# -- rankings ------------------------------------------------------------------------

def product_revenue(fact: DataFrame) -> DataFrame:
    return fact.groupBy("product_name").agg(F.sum("sales").cast("long").alias("total_revenue"))


def top_products(fact: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the highest total sales."""
    return top_k(product_revenue(fact), "total_revenue", "product_name", k, highest=True)


def bottom_products(fact: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the lowest total sales."""
    return top_k(product_revenue(fact), "total_revenue", "product_name", k, highest=False)


def ranked_top_products(fact: DataFrame, k: int = 10) -> DataFrame:
    """:func:`top_products` with a gapped rank by revenue."""
    return with_gapped_rank(top_products(fact, k), "total_revenue", "product_name",
                            highest=True, name="rank_products")


def ranked_bottom_products(fact: DataFrame, k: int = 5) -> DataFrame:
    """:func:`bottom_products` with a gapped rank by revenue."""
    return with_gapped_rank(bottom_products(fact, k), "total_revenue", "product_name",
                            highest=False, name="rank_products")


# -- customers over time -------------------------------------------------------------

def customer_cohorts(fact: DataFrame) -> DataFrame:
    """Customers by month of first order, and how many of each cohort buy each month.

    Lines are first reduced to distinct (customer, month) pairs, so a customer who
    buys very often weighs no more than one row per month in the later shuffles.
    """
    activity = (fact.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
                .select("customer_id", month_start("order_date").alias("order_month"))
                .distinct())
    cohorts = activity.groupBy("customer_id").agg(F.min("order_month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).cast("long").alias("cohort_size"))
    counts = (activity.join(cohorts, "customer_id")
              .groupBy("cohort_month", "order_month")
              .agg(F.count(F.lit(1)).cast("long").alias("customers")))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "order_month",
        ((F.year("order_month") - F.year("cohort_month")) * 12
         + F.month("order_month") - F.month("cohort_month")).cast("int").alias("months_since"),
        "customers", "cohort_size")


#: Months after the first order month at which retention is measured.
RETENTION_MONTHS = (3, 6, 12)


def customer_retention(fact: DataFrame, months: tuple[int, ...] = RETENTION_MONTHS) -> DataFrame:
    """Per first-order cohort: customers still ordering ``k`` or more months later.

    ``retained_<k>m`` counts cohort members whose last order month is at least
    ``k`` months after their first; ``retention_<k>m_pct`` is its share of the
    cohort in percent (2 decimals).  Both are NULL for a cohort whose ``k`` months
    reach beyond the last order of all.  One aggregate per customer (first and last
    month), then one per cohort; no join.
    """
    per_customer = (fact.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(month_start(F.min("order_date")).alias("cohort_month"),
                         month_start(F.max("order_date")).alias("_last")))
    span = ((F.year("_last") - F.year("cohort_month")) * 12
            + F.month("_last") - F.month("cohort_month"))
    aggs = [F.count(F.lit(1)).cast("long").alias("cohort_size")]
    aggs += [F.count_if(span >= k).cast("long").alias(f"retained_{k}m") for k in months]
    out = per_customer.groupBy("cohort_month").agg(*aggs, F.max("_last").alias("_last"))
    # One row per month is left here, so a window over all of them is small.
    end = F.max("_last").over(Window.partitionBy())
    out = out.withColumns({f"retained_{k}m": F.when(F.add_months("cohort_month", k) <= end, F.col(f"retained_{k}m"))
                           for k in months}).drop("_last")
    return out.select("*", *[round_ratio(F.col(f"retained_{k}m").cast("decimal(38,0)") * 100,
                                         F.col("cohort_size"), 2)
                             .alias(f"retention_{k}m_pct") for k in months])


def shipping_delays(sales: DataFrame) -> DataFrame:
    """Days from order to shipment per order month, and lines shipped before ordered."""
    days = F.datediff("sls_ship_dt", "sls_order_dt")
    dated = sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull())
    return (dated.select(month_start("sls_order_dt").alias("order_month"), days.alias("_d"))
            .groupBy("order_month")
            .agg(F.count(F.lit(1)).cast("long").alias("lines"),
                 (F.sum(F.col("_d").cast("long")).cast("double") / F.count(F.lit(1)))
                 .alias("avg_ship_days"),
                 F.max("_d").cast("int").alias("max_ship_days"),
                 F.count_if(F.col("_d") < 0).cast("long").alias("shipped_before_order")))


def _distinct_in_groupings(lines: DataFrame, counted: str, groups: dict[str, str], name: str) -> DataFrame:
    """Distinct values of ``counted`` in every group of every grouping of a cube.

    All groups of one value are found together, so each line is shuffled once and not
    once per grouping.  A value meets no more groups than there are, however many lines it has.
    """
    def covering(group: Column) -> Column:
        return F.array(*[F.struct(*[(F.lit(None) if covered else group[c]).cast(lines.schema[c].dataType).alias(c)
                                    for c, covered in zip(groups, choice)],
                                  *[F.lit(covered).alias(flag) for flag, covered in zip(groups.values(), choice)])
                         for choice in product((False, True), repeat=len(groups))])

    held = (lines.where(F.col(counted).isNotNull()).groupBy(counted)
            .agg(F.collect_set(F.struct(*groups)).alias("_groups")))
    met = held.select(F.inline(F.array_distinct(F.flatten(F.transform("_groups", covering)))))
    return met.groupBy(*groups, *groups.values()).agg(F.count(F.lit(1)).alias(name))


def sales_subtotals(fact: DataFrame) -> DataFrame:
    """Sales, units, orders and customers by year, country and category, with all subtotals.

    ``all_years``, ``all_countries`` and ``all_categories`` mark columns that a row covers
    completely, so a missing country differs from all countries.  The joined lines are stored
    first, because sums and both distinct counts read them.
    """
    groups = {"order_year": "all_years", "country": "all_countries", "epx_category": "all_categories"}
    lines = write_table(fact.where(F.col("order_date").isNotNull())
                        .select(F.year("order_date").alias("order_year"), "country", "epx_category", "order_number",
                                "customer_id", "sales", "quantity"), scratch_path(fact.sparkSession, "dated-lines"))
    sums = lines.groupBy(*groups).agg(F.sum("sales").alias("sales"), F.sum("quantity").alias("quantity"))
    totals = sums.cube(*groups).agg(
        *[(F.grouping(column) == 1).alias(covered) for column, covered in groups.items()],
        F.sum("sales").alias("total_sales"), F.sum("quantity").alias("total_quantity"))
    # Orders and customers are counted apart and put beside the sums of the same group.
    measures = ["total_sales", "total_quantity", "total_orders", "total_customers"]
    parts = [totals, _distinct_in_groupings(lines, "order_number", groups, "total_orders"),
             _distinct_in_groupings(lines, "customer_id", groups, "total_customers")]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    found = merged.groupBy(*groups, *groups.values()).agg(*[F.max(m).alias(m) for m in measures])
    return found.fillna(0, ["total_orders", "total_customers"])
