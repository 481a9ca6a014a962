"""Data-quality audit of the raw feeds and the cleaned layers.

Each check returns the rows it objects to.  :func:`quality_checks` builds all of
them for one warehouse, so the summary and a reviewer look at the same rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import trim_spaces
from strata.operators import quality
from strata.operators.dedup import rank_within_groups
from strata.plans import gold, rules, silver
from strata.plans.warehouse import Warehouse
from strata.sources.schemas import DECLARED_WIDTHS
from strata.sources.sinks import write_table

SALES_RAW_DATES = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]


def surplus_customer_rows(raw: DataFrame) -> DataFrame:
    """Second and later rows of each customer id (NULL ids form one group).

    Within a group rows are ranked by create date (latest first, NULL last), then
    key, trimmed last name, trimmed first name, marital status and gender.  The
    ranking uses distributed numbering, so a large group (NULL ids) is split over
    many tasks.
    """
    trimmed = raw.select(
        trim_spaces("cst_firstname").alias("cst_firstname_trimmed"),
        trim_spaces("cst_lastname").alias("cst_lastname_trimmed"),
        "cst_id", "cst_key", "cst_marital_status", "cst_gndr", "cst_create_date")
    order = [F.col("cst_create_date").desc_nulls_last(),
             F.col("cst_key").asc_nulls_last(),
             F.col("cst_lastname_trimmed").asc_nulls_last(),
             F.col("cst_firstname_trimmed").asc_nulls_last(),
             F.col("cst_marital_status").asc_nulls_last(),
             F.col("cst_gndr").asc_nulls_last()]
    ranked = rank_within_groups(trimmed, "cst_id", order, "rann")
    return ranked.where(F.col("rann") > 1)


def impossible_sales_dates(raw_sales: DataFrame) -> DataFrame:
    """Raw order lines whose 8-digit order, ship or due date is no calendar day.

    Cleaning turns such values into NULL dates; this report keeps what was lost,
    one row per bad value with the order number and product key.
    """
    return quality.impossible_int_dates(raw_sales, SALES_RAW_DATES,
                                        keep=["sls_ord_num", "sls_prd_key"])


def untrimmed_text_rows(customers: DataFrame, categories: DataFrame) -> DataFrame:
    """Customer names and category fields with leading or trailing spaces."""
    return quality.untrimmed_values({
        "crm_customer_info": (customers, ["cst_firstname", "cst_lastname"]),
        "erp_px_cat_g1v2": (categories, ["cat", "subcat", "maintenance"]),
    })


def price_repair_audit(sales: DataFrame) -> DataFrame:
    """Raw and repaired amount and price for lines whose raw price is 0 or negative."""
    return sales.where(F.col("sls_price_old") <= 0).select(
        "sls_ord_num", "sls_prd_key", "sls_quantity", "old_sls_sales", "sls_sales_new",
        "sls_price_old", "sls_price_new")


def is_inconsistent_sale() -> Column:
    """Whether amount, quantity and price disagree or one is missing or <= 0."""
    s, q, p = F.col("sls_sales_new"), F.col("sls_quantity"), F.col("sls_price_new")
    return (s.isNull() | q.isNull() | p.isNull() | (s <= 0) | (q <= 0) | (p <= 0)
            | (s.cast("long") != q.cast("long") * p.cast("long")))


def sales_consistency(sales: DataFrame) -> DataFrame:
    """Cleaned lines whose amount, quantity and price disagree or are missing or <= 0."""
    return (sales.where(is_inconsistent_sale())
            .select("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt",
                    "sls_ship_dt", "sls_due_dt", "sls_sales_new", "sls_quantity",
                    "sls_price_new")
            .orderBy(F.col("sls_ord_num").asc_nulls_last()))


def gender_source_pairs(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Distinct (CRM gender, ERP gender) pairs after cleaning; ERP NULL when unmatched."""
    demo = demographics.select(F.col("cid").alias("_cid"), F.col("gen").alias("erp_gender"))
    joined = (customers.join(demo, F.col("cst_key") == F.col("_cid"), "left")
              .withColumnRenamed("cst_gndr", "crm_gender"))
    return quality.distinct_pairs(joined, "crm_gender", "erp_gender")


def quality_checks(wh: Warehouse) -> dict[str, Callable[[], DataFrame]]:
    """Every data-quality check of the warehouse, by name, built on demand."""
    raw_customers = wh.raw("crm_customer_info")
    raw_products = wh.raw("crm_prd_info")
    raw_sales = wh.raw("crm_sales_details")
    raw_demo = wh.raw("erp_cust_az12")
    raw_categories = wh.raw("erp_px_cat_g1v2")
    return {
        "null_customer_ids": lambda: quality.null_key_rows(raw_customers, "cst_id"),
        "duplicate_customer_ids": lambda: quality.duplicate_or_null_keys(raw_customers, "cst_id"),
        "duplicate_product_ids": lambda: quality.duplicate_or_null_keys(raw_products, "prd_id"),
        "surplus_customer_rows": lambda: surplus_customer_rows(raw_customers),
        "untrimmed_text_rows": lambda: untrimmed_text_rows(raw_customers, raw_categories),
        "invalid_product_costs": lambda: quality.negative_or_null(raw_products, "prd_cost"),
        "invalid_order_dates": lambda: quality.implausible_int_dates(
            raw_sales, "sls_order_dt", SALES_RAW_DATES),
        "date_order_violations": lambda: quality.date_order_violations(
            wh.sales, "sls_order_dt", ["sls_ship_dt", "sls_due_dt"]),
        "price_repair_audit": lambda: price_repair_audit(wh.sales),
        "sales_consistency": lambda: sales_consistency(wh.sales),
        "birthdates_out_of_range": lambda: quality.dates_out_of_range(
            raw_demo, "bdate", rules.EARLIEST_BIRTH_DATE, wh.as_of),
        "orphan_sales_products": lambda: quality.orphan_rows(
            raw_sales, "sls_prd_key", wh.products, "prd_key", null_aware=True),
        "orphan_sales_customers": lambda: quality.orphan_rows(
            raw_sales, "sls_cust_id", wh.customers, "cst_id", null_aware=False),
        "customer_join_fanout": lambda: quality.key_fanout(wh.customer_dim, "customer_id"),
    }


#: Checks of single order lines, which the audit answers in one pass.
ORDER_LINE_CHECKS = ["invalid_order_dates", "date_order_violations", "price_repair_audit",
                     "sales_consistency", "orphan_sales_products", "orphan_sales_customers"]


def order_line_findings(wh: Warehouse) -> DataFrame:
    """Cleaned order lines that fail a check, with the names of those in ``failed_checks``.

    The order lines are read once for all of :data:`ORDER_LINE_CHECKS`.  Their integer
    dates are kept as ``raw_order_dt``, ``raw_ship_dt`` and ``raw_due_dt``.
    """
    raw_dates = {f"raw_{c.removeprefix('sls_')}": F.col(c) for c in SALES_RAW_DATES}
    lines = silver.silver_sales(wh.raw("crm_sales_details").withColumns(raw_dates), keep=list(raw_dates))
    customers = (wh.customers.where(F.col("cst_id").isNotNull())
                 .select(F.col("cst_id").alias("_customer"), F.lit(0).cast("long").alias("_unsalted")).distinct())
    product_keys = wh.products.select(F.col("prd_key").alias("_product"))
    keyless_products = product_keys.where(F.col("_product").isNull()).agg(F.count(F.lit(1))).scalar()
    # Lines without a customer id match nothing; the salt spreads them over many tasks.
    salted = lines.withColumn("_salt", gold.null_key_salt("sls_cust_id", ["sls_ord_num", "sls_prd_key"]))
    joined = (salted
              .join(customers, (F.col("sls_cust_id") == F.col("_customer"))
                    & (F.col("_salt") == F.col("_unsalted")), "left")
              .join(product_keys.where(F.col("_product").isNotNull()).distinct(),
                    F.col("sls_prd_key") == F.col("_product"), "left"))
    fails = {
        "invalid_order_dates": quality.is_implausible_int_date("raw_order_dt"),
        "date_order_violations": quality.is_date_order_violation("sls_order_dt", ["sls_ship_dt", "sls_due_dt"]),
        "price_repair_audit": F.col("sls_price_old") <= 0,
        "sales_consistency": is_inconsistent_sale(),
        "orphan_sales_products": (F.col("sls_prd_key").isNotNull() & F.col("_product").isNull()
                                  & (keyless_products == 0)),
        "orphan_sales_customers": F.col("sls_cust_id").isNotNull() & F.col("_customer").isNull(),
    }
    failed = F.array_compact(F.array(*[F.when(fails[name], F.lit(name)) for name in ORDER_LINE_CHECKS]))
    return joined.select(*lines.columns, failed.alias("failed_checks")).where(F.size("failed_checks") > 0)


def run_quality_audit(wh: Warehouse, target_dir: str) -> DataFrame:
    """Write every check's offending rows below ``target_dir`` and count them.

    Order lines that fail a check are in ``order_lines`` (see :func:`order_line_findings`),
    the rows of every other check in a folder of its name.  The returned summary (one row
    per check, 0 included) counts what was written, so both always agree.
    ``target_dir`` must be new: nothing is overwritten.
    """
    target = target_dir.rstrip("/")

    def stored(df: DataFrame, name: str) -> DataFrame:
        return write_table(df, f"{target}/{name}", mode="errorifexists")

    lines = stored(order_line_findings(wh), "order_lines")
    per_check = lines.agg(*[F.count_if(F.array_contains("failed_checks", name)).alias(name)
                            for name in ORDER_LINE_CHECKS])
    others = {name: stored(check(), name) for name, check in quality_checks(wh).items()
              if name not in ORDER_LINE_CHECKS}
    return quality.count_violations(others).unionByName(
        per_check.unpivot([], ORDER_LINE_CHECKS, "check_name", "violations"))


def constraint_audit(wh: Warehouse) -> DataFrame:
    """Violations of the keys, the foreign key and the text widths declared for raw tables.

    Each table is scanned once for all its width rules; key rules are one
    aggregate each; the foreign key is an anti join on the non-NULL ids.
    """
    parts = []

    def key_rule(table: str, key: str) -> DataFrame:
        counts = wh.raw(table).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        bad = counts.where(F.col(key).isNull() | (F.col("_n") > 1))
        return bad.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations")
                       ).select(F.lit(table).alias("table_name"), F.lit(key).alias("column_name"),
                                F.lit("primary key").alias("rule"),
                                F.lit(None).cast("int").alias("max_length"), "violations")

    for table, key in [("crm_customer_info", "cst_id"), ("crm_prd_info", "prd_id"),
                       ("crm_sales_details", "sls_ord_num"), ("erp_cust_az12", "cid")]:
        parts.append(key_rule(table, key))

    sales = wh.raw("crm_sales_details")
    customer_ids = wh.raw("crm_customer_info").select(F.col("cst_id").alias("_id"))
    missing = quality.orphan_rows(sales, "sls_cust_id", customer_ids, "_id", null_aware=False)
    parts.append(missing.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
        F.lit("crm_sales_details").alias("table_name"), F.lit("sls_cust_id").alias("column_name"),
        F.lit("foreign key").alias("rule"), F.lit(None).cast("int").alias("max_length"),
        "violations"))

    for table, widths in DECLARED_WIDTHS.items():
        counted = wh.raw(table).agg(*[
            F.count_if(F.char_length(F.col(c)) > n).cast("long").alias(c)
            for c, n in widths.items()])
        args = ", ".join(f"'{c}', {n}, `{c}`" for c, n in widths.items())
        parts.append(counted.selectExpr(
            f"stack({len(widths)}, {args}) as (column_name, max_length, violations)").select(
                F.lit(table).alias("table_name"), "column_name", F.lit("width").alias("rule"),
                F.col("max_length").cast("int").alias("max_length"),
                F.col("violations").cast("long").alias("violations")))
    return reduce(DataFrame.unionByName, parts)


def product_version_history(raw_products: DataFrame) -> DataFrame:
    """Stored end date beside the next version's start, for keys with several versions."""
    return quality.version_history(raw_products, "prd_key", "prd_start_dt",
                                   ["prd_id", "prd_key", "prd_start_dt", "prd_end_dt"])


def current_product_versions(products: DataFrame) -> DataFrame:
    """Cleaned product versions that are the last of their full key."""
    return gold.current_versions(products)
