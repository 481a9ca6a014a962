"""Reports and audits on a few made-up rows, with values worked out by hand."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest

from strata.plans import analytics, audit
from strata.plans.silver import silver_sales
from strata.sources.schemas import CRM_PRD_INFO, CRM_SALES_DETAILS, RAW_TABLES

DAY = dt.date


@pytest.fixture(scope="module")
def fact(spark):
    return spark.createDataFrame([
        # order, customer, sales, units, price, category, order date
        ("A", 1, 10, 2, 5, "Bikes", DAY(2020, 3, 1)),
        ("A", 1, 6, 1, 6, "Bikes", DAY(2020, 4, 1)),
        ("B", None, 8, None, None, "Bikes", DAY(2022, 1, 1)),
        ("C", 2, 3, 3, 8, None, DAY(2022, 1, 5)),
        (None, 2, 5, 1, 7, "Bikes", None)],
        "order_number string, customer_id long, sales int, quantity int, filtered_price int, "
        "epx_category string, order_date date")


@pytest.fixture(scope="module")
def products(spark):
    return spark.createDataFrame([("Road",), ("Road",), ("Helmet",), (None,)], "product_name string")


@pytest.fixture(scope="module")
def customers(spark):
    return spark.createDataFrame([(1,), (2,), (2,), (3,), (None,)], "customer_id long")


def test_entity_counts(fact, products, customers):
    counts = {tuple(r) for r in analytics.entity_counts(fact, products, customers).collect()}
    assert counts == {("orders", 4, 3), ("products", 3, 2), ("customers", 4, 3)}


def test_category_growth_skips_years_without_sales(fact):
    rows = {tuple(r) for r in analytics.category_year_over_year(fact).collect()}
    assert rows == {(2020, "Bikes", 16, None, None, None), (2022, "Bikes", 8, 16, -8, -50.0),
                    (2022, None, 3, None, None, None)}


@pytest.fixture(scope="module")
def raw_sales(spark):
    return spark.createDataFrame([
        ("S1", "P", 1, 20240105, 20240107, 20240110, 10, 2, 5),       # right
        ("S2", "P", 1, 20240108, 20240107, None, 9, 2, 0),            # price 0 gives sales 0, price 4; ordered after shipping
        ("S3", "P", 9, 20240105, None, 20240101, 10, 2, -5),          # negative price is repaired; due before ordered
        ("S4", "Q", None, 202401, 20240107, 20240110, None, None, 5)  # no date, no quantity
    ], CRM_SALES_DETAILS)


def test_order_line_checks(spark, raw_sales):
    sales = silver_sales(raw_sales)
    repaired = {(r.sls_ord_num, r.sls_sales_new, r.sls_price_new) for r in audit.price_repair_audit(sales).collect()}
    assert repaired == {("S2", 0, 4), ("S3", 10, 5)}
    assert [r.sls_ord_num for r in audit.sales_consistency(sales).collect()] == ["S2", "S4"]
    wh = SimpleNamespace(
        raw=lambda name: raw_sales,
        customers=spark.createDataFrame([(1,), (None,)], "cst_id long"),
        products=spark.createDataFrame([("P",), ("P",)], "prd_key string"))
    found = {r.sls_ord_num: set(r.failed_checks) for r in audit.order_line_findings(wh).collect()}
    assert found == {
        "S2": {"date_order_violations", "price_repair_audit", "sales_consistency"},
        "S3": {"date_order_violations", "price_repair_audit", "orphan_sales_customers"},
        "S4": {"date_order_violations", "invalid_order_dates", "sales_consistency", "orphan_sales_products"}}


def test_shipping_delays(spark, raw_sales):
    rows = [tuple(r) for r in analytics.shipping_delays(silver_sales(raw_sales)).collect()]
    assert rows == [(DAY(2024, 1, 1), 2, 0.5, 2, 1)]


def test_constraint_audit(spark, raw_sales):
    tables = {name: spark.createDataFrame([], schema) for name, schema in RAW_TABLES.items()}
    customer = ("K" * 101, "é" * 50, None, "single", "M", None)
    tables["crm_customer_info"] = spark.createDataFrame(
        [(1, *customer), (1, *customer), (None, *customer), (2, *customer)], RAW_TABLES["crm_customer_info"])
    tables["crm_sales_details"] = raw_sales
    rows = {(r.column_name, r.rule): r.violations
            for r in audit.constraint_audit(SimpleNamespace(raw=tables.__getitem__)).collect()
            if r.table_name in ("crm_customer_info", "crm_sales_details")}
    assert rows == {
        ("cst_id", "primary key"): 3, ("sls_ord_num", "primary key"): 0, ("sls_cust_id", "foreign key"): 1,
        ("cst_key", "width"): 4, ("cst_firstname", "width"): 0, ("cst_lastname", "width"): 0,
        ("cst_marital_status", "width"): 4, ("cst_gndr", "width"): 0,
        ("sls_ord_num", "width"): 0, ("sls_prd_key", "width"): 0}


def test_version_history(spark):
    raw = spark.createDataFrame([
        (1, "A", None, None, None, DAY(2020, 1, 1), DAY(2019, 1, 1)),
        (2, "A", None, None, None, DAY(2021, 1, 1), None),
        (3, "B", None, None, None, DAY(2020, 1, 1), None)], CRM_PRD_INFO)
    assert {(r.prd_id, r.next_start_dt) for r in audit.product_version_history(raw).collect()} == \
        {(1, DAY(2021, 1, 1)), (2, None)}


def test_gender_pairs(spark):
    customers = spark.createDataFrame([("a", "Male"), ("b", "Male"), ("c", "Unknown")], "cst_key string, cst_gndr string")
    demographics = spark.createDataFrame([("a", "Female"), ("a", "Male"), ("b", "Male")], "cid string, gen string")
    assert {tuple(r) for r in audit.gender_source_pairs(customers, demographics).collect()} == \
        {("Male", "Female"), ("Male", "Male"), ("Unknown", None)}
