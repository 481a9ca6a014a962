"""Lazy access to every layer of the warehouse built from one set of raw tables."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from strata.plans import gold, rules, silver
from strata.session import scratch_path
from strata.sources.raw import read_raw
from strata.sources.sinks import write_table


class Warehouse:
    """Builds silver and gold relations on demand from the raw tables in ``source_dir``.

    Each property is a lazy DataFrame, so a job that needs three columns of the fact
    reads three columns of the raw tables.  Two kinds run a small job when first used:
    keyed dimensions (numbering takes a checkpoint) and :attr:`product_fact`.
    """

    def __init__(self, spark: SparkSession, source_dir: str, as_of: dt.date = rules.AS_OF):
        self.spark = spark
        self.source_dir = source_dir
        self.as_of = as_of

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.source_dir, name)

    @cached_property
    def customers(self) -> DataFrame:
        return silver.silver_customers(self.raw("crm_customer_info"))

    @cached_property
    def products(self) -> DataFrame:
        return silver.silver_products(self.raw("crm_prd_info"))

    @cached_property
    def sales(self) -> DataFrame:
        return silver.silver_sales(self.raw("crm_sales_details"))

    @cached_property
    def demographics(self) -> DataFrame:
        return silver.silver_demographics(self.raw("erp_cust_az12"), self.as_of)

    @cached_property
    def locations(self) -> DataFrame:
        return silver.silver_locations(self.raw("erp_loc_a101"))

    @cached_property
    def categories(self) -> DataFrame:
        return silver.silver_categories(self.raw("erp_px_cat_g1v2"))

    @cached_property
    def customer_dim(self) -> DataFrame:
        return gold.dim_customers_unkeyed(self.customers, self.demographics, self.locations)

    @cached_property
    def product_dim(self) -> DataFrame:
        return gold.dim_products_unkeyed(self.products, self.categories)

    @cached_property
    def keyed_customer_dim(self) -> DataFrame:
        return gold.dim_customers(self.customers, self.demographics, self.locations)

    @cached_property
    def keyed_product_dim(self) -> DataFrame:
        return gold.dim_products(self.products, self.categories)

    @cached_property
    def fact(self) -> DataFrame:
        """The sales fact on unkeyed dimensions: every analytic reads this."""
        return gold.fact_sales(self.sales, self.product_dim, self.customer_dim)

    @cached_property
    def product_fact(self) -> DataFrame:
        """The rows of :attr:`fact` without customer columns.

        Customers matter here only where a repeated ERP key repeats their order lines.
        Those few customers are stored first, so Spark knows the size of their list and
        joins it without a shuffle of the order lines while it is small.
        """
        repeated = write_table(gold.repeated_customers(self.customer_dim),
                               scratch_path(self.spark, "repeated-customers"))
        lines = gold.fact_sales(self.sales, self.product_dim, repeated)
        return lines.drop(*repeated.columns)

    @cached_property
    def keyed_fact(self) -> DataFrame:
        """The published sales fact, surrogate keys included."""
        return gold.fact_sales(self.sales, self.keyed_product_dim, self.keyed_customer_dim)
