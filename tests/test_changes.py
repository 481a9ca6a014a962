"""Comparing published states, and the customer report kept up to date by deliveries."""

from __future__ import annotations

import pytest

from strata import jobs


def test_daily_update_changes_only_what_order_lines_feed(spark, small_dir):
    rows = {r.table_name: r for r in jobs.refresh_differences(spark, small_dir).collect()}
    assert len(rows) == 11
    for name, r in rows.items():
        assert r.rows_before - r.rows_removed + r.rows_added == r.rows_after
        fed = name in ("silver_sales", "fact_sales", "customer_report", "product_report")
        assert (r.rows_added > 0) == fed and (r.rows_removed > 0) == fed, name
    assert rows["fact_sales"].rows_added == rows["silver_sales"].rows_added


def test_columns_of_published_relations(spark, small_dir):
    rows = jobs.layer_columns(spark, small_dir).collect()
    first = {r.table_name: r.column_name for r in rows if r.position == 1}
    assert len(first) == 11 and first["dim_customers"] == "table_key"
    keys = {(r.table_name, r.column_name): (r.data_type, r.null_count) for r in rows}
    assert keys["dim_products", "product_end_date"][0] == "date" and keys["dim_customers", "table_key"] == ("bigint", 0)
