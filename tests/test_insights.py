"""Small made-up tables with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from strata import jobs
from strata.functions import repair_sales
from strata.plans import analytics, insights

DAY = dt.date(2024, 3, 5)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_margins_use_the_version_valid_on_the_day(spark):
    versions = spark.createDataFrame(
        [(1, "A", dt.date(2023, 1, 1), 3), (2, "A", dt.date(2024, 3, 5), 5), (3, "A", dt.date(2024, 3, 5), 4)],
        "prd_id long, prd_key string, prd_start_dt date, prd_cost_coalesce int")
    lines = spark.createDataFrame(
        [("A", dt.date(2024, 3, 4), 10, 2), ("A", DAY, 10, 2), ("A", DAY, 7, None), ("A", dt.date(2022, 1, 1), 9, 1), ("B", DAY, 5, 1)],
        "sls_prd_key string, sls_order_dt date, sls_sales_new int, sls_quantity int")
    assert _rows(insights.product_margins(lines, versions)) == [
        (2022, "A", 9, None, None, None), (2024, "A", 27, 20, 14, 6), (2024, "B", 5, None, None, None)]


def test_lift_of_pairs(spark):
    lines = spark.createDataFrame([("1", "a"), ("1", "b"), ("1", "b"), ("2", "a"), ("3", "b"), ("3", "a"), ("4", "c")],
                                  "sls_ord_num string, sls_prd_key string")
    assert _rows(insights.products_bought_together(lines)) == [("a", "b", 2, 3, 2, 2 * 4 / 3 / 2)]


def _fact(spark, rows):
    return spark.createDataFrame(rows, "customer_id long, order_date date, order_number string, sales int, filtered_price int")


def test_running_average_rounds_exact_halves_up(spark):
    """Monthly means 31/3 and 10.02 and so on add up to halves that 9 digits would miss."""
    rows = [(1, dt.date(2024, m, 1), "o", 1, p) for m in (1, 2, 3) for p in (10, 10, 11)]
    rows += [(1, dt.date(2024, 4, 1), "o", 1, p) for p in [10] * 49 + [11]]
    assert [r.running_average_sales for r in analytics.running_average(_fact(spark, rows)).collect()][-1] == 10.26


def test_retention_is_unknown_until_the_time_has_passed(spark):
    rows = [(1, dt.date(2024, 1, 5), "a", 1, 1), (1, dt.date(2024, 6, 5), "b", 1, 1), (2, dt.date(2024, 5, 1), "c", 1, 1)]
    found = {r.cohort_month.month: (r.retained_3m, r.retention_3m_pct, r.retained_6m)
             for r in analytics.customer_retention(_fact(spark, rows)).collect()}
    assert found == {1: (1, 100.0, None), 5: (None, None, None)}


def test_oversized_amount_keeps_the_raw_one(spark):
    row = spark.createDataFrame([(7, 100_000, 100_000)], "s int, q int, p int").select(repair_sales("s", "q", "p")).first()
    assert row[0] == 7


def _delivery(spark, order: str, name: str, tail: str = ""):
    lines = [(name, dt.datetime(2024, 11, 2), n, text) for n, text in
             ((1, "header"), (2, f"{order},P-1,1,20241101,20241102,20241103,5,1,5{tail}"))]
    return spark.createDataFrame(lines, "file_name string, received_at timestamp, line_no int, line string")


def test_inventory_lists_what_a_refresh_published(spark, small_dir):
    found = jobs.layer_inventory(spark, small_dir).collect()
    assert len(found) == 11 and {(r.layer, r.kind) for r in found} == {("silver", "table"), ("gold", "view")}
    written = {r.table_name: r.row_count for r in jobs.refresh_warehouse(spark, small_dir).collect()}
    assert {r.table_name: r.row_count for r in found} == written
