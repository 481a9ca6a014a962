"""Gold layer: customer and product dimensions and the wide sales fact.

Dimensions come in two forms.  The keyed form prepends a gap-free surrogate key
(distributed numbering, one checkpoint); the unkeyed form skips it.  The fact
joins dimensions on natural keys, so analytics use the unkeyed form and never pay
for numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.numbering import surrogate_key
from strata.plans import rules

CUSTOMER_COLUMNS = ["customer_id", "customer_key", "first_name", "last_name",
                    "marital_status", "gender", "date_created", "birthday", "country"]
PRODUCT_COLUMNS = ["product_id", "uncut_product_key", "category_id", "product_key",
                   "product_name", "product_cost", "product_line", "epx_category_id",
                   "epx_category", "epx_sub_subcategory", "epx_maintenance",
                   "product_start_date", "product_end_date"]
#: Number of shuffle keys over which order lines without a customer id are spread.
NULL_KEY_SALTS = 64

SALES_COLUMNS = ["order_number", "sales_product_key", "sales_customer_id", "order_date",
                 "shipping_date", "due_date", "sales", "quantity", "unfiltered_price",
                 "filtered_price"]


def prefer_source(primary: str, fallback: str, unknown: str = rules.UNKNOWN):
    """The primary value unless it is ``unknown``; then the fallback, else ``unknown``."""
    return (F.when(F.col(primary) != F.lit(unknown), F.col(primary))
            .otherwise(F.coalesce(F.col(fallback), F.lit(unknown))))


def enrich_customers(customers: DataFrame, demographics: DataFrame,
                     locations: DataFrame) -> DataFrame:
    """CRM customers left-joined to ERP demographics and locations on the customer key.

    Both joins use the same key, so the customer side is shuffled once for both.
    Repeated ERP keys multiply rows, as an outer join does.
    """
    demo = demographics.select(F.col("cid").alias("_demo_cid"), "bdate", "gen")
    loc = locations.select(F.col("cid").alias("_loc_cid"), "cntry")
    return (customers
            .join(demo, F.col("cst_key") == F.col("_demo_cid"), "left")
            .join(loc, F.col("cst_key") == F.col("_loc_cid"), "left"))


def dim_customers_unkeyed(customers: DataFrame, demographics: DataFrame,
                          locations: DataFrame) -> DataFrame:
    """The customer dimension without its surrogate key."""
    joined = enrich_customers(customers, demographics, locations)
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_key"),
        F.col("cst_firstname_trimmed").alias("first_name"),
        F.col("cst_lastname_trimmed").alias("last_name"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_source("cst_gndr", "gen").alias("gender"),
        F.col("cst_create_date").alias("date_created"),
        F.col("bdate").alias("birthday"),
        F.col("cntry").alias("country"))


def dim_customers(customers: DataFrame, demographics: DataFrame,
                  locations: DataFrame) -> DataFrame:
    """Customer dimension with ``table_key`` 1..n by customer id, NULL ids last.

    Rows sharing an id are ordered by their other columns, so a rerun over the
    same input gives every row the same key.
    """
    return surrogate_key(dim_customers_unkeyed(customers, demographics, locations),
                         [F.col(c).asc_nulls_last() for c in CUSTOMER_COLUMNS], "table_key")


def current_versions(products: DataFrame) -> DataFrame:
    """Product versions without a derived end date: the last version of each key."""
    return products.where(F.col("prd_end_dt").isNull())


def dim_products_unkeyed(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with their ERP category, without a surrogate key."""
    cats = categories.select(
        F.col("id").alias("epx_category_id"), F.col("cat").alias("epx_category"),
        F.col("subcat").alias("epx_sub_subcategory"),
        F.col("maintenance").alias("epx_maintenance"))
    current = current_versions(products)
    joined = current.join(cats, current["cat_id"] == cats["epx_category_id"], "left")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("original_key").alias("uncut_product_key"),
        F.col("cat_id").alias("category_id"),
        F.col("prd_key").alias("product_key"),
        F.col("prd_nm").alias("product_name"),
        F.col("prd_cost_coalesce").alias("product_cost"),
        F.col("prd_line").alias("product_line"),
        "epx_category_id", "epx_category", "epx_sub_subcategory", "epx_maintenance",
        F.col("prd_start_dt").alias("product_start_date"),
        F.col("prd_end_dt").alias("product_end_date"))


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension with ``product_table_key`` 1..n by short product key.

    Versions sharing a short key are ordered by their other columns, so keys are
    stable across reruns over the same input.
    """
    order = ["product_key"] + [c for c in PRODUCT_COLUMNS if c != "product_key"]
    return surrogate_key(dim_products_unkeyed(products, categories),
                         [F.col(c).asc_nulls_last() for c in order], "product_table_key")


def null_key_salt(key: str, spread_by: list[str]):
    """0 for a non-NULL ``key``; for a NULL key a hash of ``spread_by`` in 0..N-1."""
    return (F.when(F.col(key).isNull(),
                   F.pmod(F.xxhash64(*spread_by), F.lit(NULL_KEY_SALTS)))
            .otherwise(F.lit(0).cast("long")))


def repeated_customers(customers: DataFrame) -> DataFrame:
    """Customers on more than one row of the dimension: their id and key on as many rows."""
    copies = (customers.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id", "customer_key").agg(F.count(F.lit(1)).alias("_n")))
    return (copies.where(F.col("_n") > 1)
            .select("customer_id", "customer_key", F.explode(F.sequence(F.lit(1).cast("long"), "_n")))
            .drop("col"))


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Order lines left-joined to products and customers on natural keys.

    Orphan lines stay, with NULL attributes.  Both joins are left joins from the
    order lines on independent keys, so their order does not change the result;
    the plan is chosen for scale:

    * customers grow with the business and are joined first, by a shuffle of the
      narrow cleaned order lines on the customer id.  Adaptive execution
      broadcasts the customer side instead when its measured size is small, and
      otherwise splits skewed partitions (frequent buyers).  Lines without a
      customer id are spread over many partitions by a deterministic salt, since
      they can never match;
    * current product versions are joined after that shuffle.  Adaptive execution
      broadcasts them while their measured size is small; beyond that it splits
      the partitions of very popular products.
    """
    lines = sales.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("sales_product_key"),
        F.col("sls_cust_id").alias("sales_customer_id"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales_new").alias("sales"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price_old").alias("unfiltered_price"),
        F.col("sls_price_new").alias("filtered_price"))
    # NULL customer ids match nothing but would all hash to one shuffle partition;
    # on both sides a deterministic salt spreads them, and every other row keeps
    # salt 0, so the join keys become (id, salt) and matches are unchanged.
    # The salts hash only columns these joins read anyway (the product key, the
    # customer key), so column pruning still reaches the scans.
    lines = lines.withColumn("_salt", null_key_salt("sales_customer_id", ["sales_product_key"]))
    salted = customers.withColumn("_dim_salt", null_key_salt("customer_id", ["customer_key"]))
    with_customers = lines.join(
        salted, (lines["sales_customer_id"] == salted["customer_id"])
        & (lines["_salt"] == salted["_dim_salt"]), "left")
    joined = with_customers.join(
        products, with_customers["sales_product_key"] == products["product_key"], "left")
    return joined.select(*SALES_COLUMNS, *products.columns, *customers.columns)
