"""Silver layer: one cleaning job per raw feed.

Each job is a single projection over its feed, except customers (which first drop
every repeated id) and products (whose validity end dates need the next version).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import (decode, normalize_country, null_after, parse_int_date,
                              repair_price, repair_sales, strip_prefix, strip_separator,
                              trim_spaces)
from strata.operators.dedup import drop_repeated_keys, latest_per_key
from strata.plans import rules


def clean_customer_columns(df: DataFrame) -> DataFrame:
    """Trim names and decode marital status and gender, in silver column order."""
    return df.select(
        "cst_id",
        trim_spaces("cst_firstname").alias("cst_firstname_trimmed"),
        trim_spaces("cst_lastname").alias("cst_lastname_trimmed"),
        "cst_key",
        decode("cst_marital_status", rules.MARITAL_STATUS).alias("cst_marital_status"),
        decode("cst_gndr", rules.CRM_GENDER).alias("cst_gndr"),
        "cst_create_date")


def silver_customers(raw: DataFrame) -> DataFrame:
    """Drop every row of a repeated customer id (NULL ids stay), then clean."""
    return clean_customer_columns(drop_repeated_keys(raw, "cst_id"))


def customer_latest_versions(raw: DataFrame) -> DataFrame:
    """Keep each customer's latest version instead of deleting repeated ids.

    Latest is the greatest create date (NULL lowest); ties go to the greatest key,
    last name, first name, marital status and gender as raw text.
    """
    order = [F.col(c) for c in ("cst_create_date", "cst_key", "cst_lastname",
                                "cst_firstname", "cst_marital_status", "cst_gndr")]
    return clean_customer_columns(latest_per_key(raw, "cst_id", order))


def silver_products(raw: DataFrame) -> DataFrame:
    """Split keys, fill missing cost, decode the line and derive validity end dates.

    The end date is the day before the next version of the same full key starts
    (NULL for the last); the source end date is ignored.  Versions of one key are
    few, so the window partitions are small.
    """
    versions = Window.partitionBy("prd_key").orderBy(F.col("prd_start_dt").asc_nulls_first())
    key = F.col("prd_key")
    return raw.select(
        "prd_id",
        key.alias("original_key"),
        F.replace(F.substr(key, F.lit(1), F.lit(5)), F.lit("-"), F.lit("_")).alias("cat_id"),
        F.substr(key, F.lit(7)).alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).cast("int").alias("prd_cost_coalesce"),
        decode("prd_line", rules.PRODUCT_LINE).alias("prd_line"),
        "prd_start_dt",
        F.date_sub(F.lead("prd_start_dt").over(versions), 1).alias("prd_end_dt"))


def silver_sales(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse integer dates and repair amounts and prices in one projection.

    Raw amount and price are kept beside the repaired ones; no row is dropped,
    so this stage never shuffles.  ``keep`` names extra input columns to carry
    through at the end.
    """
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return raw.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id",
        parse_int_date("sls_order_dt").alias("sls_order_dt"),
        parse_int_date("sls_ship_dt").alias("sls_ship_dt"),
        s.alias("old_sls_sales"),
        parse_int_date("sls_due_dt").alias("sls_due_dt"),
        repair_sales(s, q, p).alias("sls_sales_new"),
        q.alias("sls_quantity"),
        p.alias("sls_price_old"),
        repair_price(s, q, p).alias("sls_price_new"),
        *keep)


def silver_demographics(raw: DataFrame, as_of: dt.date = rules.AS_OF) -> DataFrame:
    """Strip the NAS key prefix, null future birth dates and decode gender."""
    return raw.select(
        strip_prefix("cid", rules.ERP_KEY_PREFIX).alias("cid"),
        null_after("bdate", as_of).alias("bdate"),
        decode("gen", rules.ERP_GENDER).alias("gen"))


def silver_locations(raw: DataFrame) -> DataFrame:
    """Remove hyphens from keys and normalise country codes."""
    return raw.select(strip_separator("cid", "-").alias("cid"),
                      normalize_country("cntry", rules.COUNTRY).alias("cntry"))


def silver_categories(raw: DataFrame) -> DataFrame:
    """The category lookup, copied unchanged."""
    return raw.select("id", "cat", "subcat", "maintenance")


def maintenance_label(col: str = "maintenance"):
    """Label of a maintenance flag: upper-cased but not trimmed."""
    return decode(col, rules.MAINTENANCE, default=rules.MAINTENANCE_DEFAULT, trim=False)
