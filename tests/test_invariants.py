"""Laws the warehouse relations keep, checked on the medium test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata import jobs
from strata.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def wh(spark, medium_dir):
    return Warehouse(spark, medium_dir)


def _total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_one_current_version_per_product_key(spark, medium_dir):
    current = jobs.current_product_versions(spark, medium_dir)
    assert current.count() == current.select("original_key").distinct().count()


def test_surrogate_keys_are_one_to_n(spark, medium_dir):
    for name, key in (("dim_customers", "table_key"), ("dim_products", "product_table_key")):
        dim = getattr(jobs, name)(spark, medium_dir)
        stats = dim.agg(F.count(F.lit(1)), F.min(key), F.max(key), F.countDistinct(key)).first()
        assert (stats[1], stats[2], stats[3]) == (1, stats[0], stats[0]), name


def test_report_totals_equal_the_fact(spark, medium_dir, wh):
    fact_sales = _total(wh.fact, "sales")
    assert _total(jobs.customer_report(spark, medium_dir), "total_sales") == fact_sales
    assert _total(jobs.product_report(spark, medium_dir), "seg_sales") == fact_sales
    assert _total(jobs.revenue_by_category(spark, medium_dir), "total_revenue") == fact_sales


def test_last_running_total_is_all_dated_sales(spark, medium_dir, wh):
    dated = _total(wh.fact.where(F.col("order_date").isNotNull()), "sales")
    for name in ("running_total_monthly", "running_average_yearly"):
        last = getattr(jobs, name)(spark, medium_dir).orderBy(F.desc("order_date")).first()
        assert last.running_total_sales == dated, name


def test_country_category_years_add_up_to_sales_by_year(spark, medium_dir):
    by_year = {r.order_year: r.total_sales for r in jobs.sales_by_year(spark, medium_dir).collect()}
    summed = {r[0]: r[1] for r in jobs.country_category_revenue(spark, medium_dir)
              .groupBy("order_year").agg(F.sum("total_sales")).collect()}
    assert summed == by_year


def test_cohort_month_zero_is_the_whole_cohort(spark, medium_dir):
    first = jobs.customer_cohorts(spark, medium_dir).where(F.col("months_since") == 0)
    assert first.where(F.col("customers") != F.col("cohort_size")).count() == 0
    assert first.count() > 0


def test_category_shares_sum_to_about_100(spark, medium_dir):
    shares = [r.percent_cat for r in jobs.category_share(spark, medium_dir).collect()
              if r.percent_cat is not None]
    assert abs(sum(shares) - 100) < 0.01 * len(shares) + 1e-9


def test_fact_keeps_every_order_line_when_keys_are_unique(spark, medium_dir, wh):
    customers_unique = wh.customer_dim.groupBy("customer_id").count() \
        .where((F.col("count") > 1) & F.col("customer_id").isNotNull()).count() == 0
    products_unique = wh.product_dim.groupBy("product_key").count() \
        .where(F.col("count") > 1).count() == 0
    if customers_unique and products_unique:
        assert wh.fact.count() == wh.sales.count()
    else:
        assert wh.fact.count() >= wh.sales.count()
