"""Jobs over all order lines shuffle each line as rarely and as narrowly as they can."""

from __future__ import annotations

import pytest

from strata import jobs
from strata.plans import insights, refresh
from strata.plans.publish import write_layer
from strata.plans.warehouse import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_product_pairs_are_formed_inside_each_order(spark):
    lines = spark.createDataFrame([("o", "a"), ("o", "b"), ("o", "b"), ("n", "a"), (None, "b")], "sls_ord_num string, sls_prd_key string")
    pairs = insights.products_bought_together(lines)
    assert _plan(pairs).count("Join Inner") == 2
    assert [tuple(r) for r in pairs.collect()] == [("a", "b", 1, 2, 2, 0.5)]


@pytest.mark.parametrize("name, unwanted", [("sales_subtotals", "order_number"), ("product_recommendations", "LeftAnti")])
def test_groupings_and_candidates_leave_their_lines_in_place(spark, small_dir, name, unwanted):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert not any(unwanted in line for line in plan.splitlines() if "Expand" in line or "Join" in line)


def test_wide_rows_of_the_fact_are_written_where_they_are_made(spark, small_dir):
    written, plans = {}, {}

    class Run:
        def write(self, df, layer, name, in_place=False):
            written[name] = in_place
            plans[name] = _plan(df)
            return df

    refresh.write_fact(Run(), refresh.silver_relations(Warehouse(spark, small_dir)))
    assert written["fact_sales"] and "rightHint=(strategy=broadcast)" in plans["fact_sales"]


def test_rows_written_in_place_are_not_moved(spark, tmp_path):
    lines = spark.range(0, 100, numPartitions=2).selectExpr("id", "make_date(2020 + int(id % 3), 1, 1) AS day")
    written = write_layer(lines, str(tmp_path / "lines"), "day", in_place=True)
    assert len(written.inputFiles()) == 6
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, lines.collect()))
