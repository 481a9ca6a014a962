"""Plan shape: no cartesian products and no Python evaluation in any job."""

from __future__ import annotations

import pytest

from strata import jobs

WRITING_JOBS = {"refresh_warehouse", "daily_warehouse_update", "evolve_sales_schema", "stream_sales_feed",
                "stream_daily_revenue", "stream_feed_file_audit", "stream_late_lines"}
JOB_NAMES = sorted(
    name for name, fn in vars(jobs).items()
    if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == "strata.jobs"
    and name not in WRITING_JOBS)
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]


@pytest.mark.parametrize("name", JOB_NAMES)
def test_plan_has_no_cartesian_or_python(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def test_filters_reach_the_scan(spark, small_dir):
    plan = jobs.sales_by_year(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan or "FileScan" in plan
    invalid = jobs.invalid_product_costs(spark, small_dir)
    scan = invalid._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(IsNull(prd_cost),LessThan(prd_cost,0))]" in scan


@pytest.mark.parametrize("name", ["fact_sales", "customer_report", "ranked_top_products",
                                  "running_average_monthly", "surplus_customer_rows"])
def test_results_do_not_depend_on_partition_count(spark, small_dir, name):
    from tests.compare import diff_multisets, rows_of_spark
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(rows_of_spark(getattr(jobs, name)(spark, small_dir)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert not diff_multisets(results[0], results[1])


def test_columns_are_pruned_down_to_the_scans(spark, small_dir):
    """A per-category total reads no order dates, and a total per customer reads no birth dates."""
    import re

    def scan(df, table):
        plan = df._jdf.queryExecution().executedPlan().toString()
        return next(line.split("Batched")[0] for line in plan.split("\n")
                    if "FileScan parquet" in line and re.search(rf"/{table}\.parquet", line))

    sales = scan(jobs.revenue_by_category(spark, small_dir), "crm_sales_details")
    for col in ("sls_order_dt", "sls_ship_dt", "sls_due_dt", "sls_ord_num"):
        assert col not in sales, col
    assert "bdate" not in scan(jobs.revenue_by_customer(spark, small_dir), "erp_cust_az12")
    assert "cst_firstname" not in scan(jobs.quantity_by_country(spark, small_dir), "crm_customer_info")


PRODUCT_JOBS = ["revenue_by_category", "category_share", "category_year_over_year", "product_year_over_year",
                "top_products", "ranked_bottom_products", "running_total_monthly", "running_average_yearly",
                "quantity_totals", "average_price", "approx_top_products", "order_value_percentiles"]


@pytest.mark.parametrize("name", PRODUCT_JOBS)
def test_jobs_without_customer_columns_do_not_shuffle_by_customer(spark, small_dir, name):
    plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(sales_customer_id" not in plan
    assert "BroadcastHashJoin [sales_customer_id" in plan
