"""Full refresh: same relations and counts when run twice; readers see committed runs only."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from tests.compare import diff_multisets, rows_of_spark
from strata.plans.refresh import ( PublishedWarehouse,
                                  refresh_warehouse)


def test_quality_audit_keeps_rows_it_counts(spark, small_dir):
    from strata.plans.audit import ORDER_LINE_CHECKS, quality_checks, run_quality_audit
    from strata.plans.warehouse import Warehouse
    wh = Warehouse(spark, small_dir)
    target = os.path.join(tempfile.mkdtemp(prefix="strata-audit-"), "audit")
    summary = {r.check_name: r.violations for r in run_quality_audit(wh, target).collect()}
    assert set(summary) == set(quality_checks(wh))
    lines = spark.read.parquet(os.path.join(target, "order_lines"))
    for name, check in quality_checks(wh).items():
        kept = (lines.where(F.array_contains("failed_checks", name)) if name in ORDER_LINE_CHECKS
                else spark.read.parquet(os.path.join(target, name)))
        assert kept.count() == summary[name] == check().count(), name
    assert summary["invalid_order_dates"] > 0


def test_analytics_on_published_tables_equal_those_from_raw(spark, small_dir):
    from strata import jobs
    from strata.plans import analytics
    root = os.path.join(tempfile.mkdtemp(prefix="strata-wh-"), "warehouse")
    refresh_warehouse(spark, small_dir, root).collect()
    published = PublishedWarehouse(spark, root)
    pairs = [
        (analytics.revenue_by_category(published.fact), jobs.revenue_by_category),
        (analytics.sales_by_month(published.fact), jobs.sales_by_month),
        (analytics.customers_by_country(published.customer_dim), jobs.customers_by_country),
        (analytics.products_by_category(published.product_dim), jobs.products_by_category),
    ]
    for stored, job in pairs:
        assert not diff_multisets(rows_of_spark(stored), rows_of_spark(job(spark, small_dir))), \
            job.__name__


def test_each_year_is_written_to_few_files(spark, tmp_path):
    from strata.plans.publish import write_layer
    lines = spark.range(0, 4000, numPartitions=16).select(
        "id", F.make_date(F.lit(2020) + F.col("id").cast("int") % 4, F.lit(1), F.lit(1)).alias("day"))
    written = write_layer(lines, str(tmp_path / "lines"), "day")
    assert written.count() == 4000 and written.columns == ["id", "day"]
    assert len(written.inputFiles()) == 4


def test_readers_see_one_whole_run_at_every_moment(spark, tmp_path):
    """Both relations keep the old run until the one record that publishes the new one."""
    from strata.plans.publish import Publication

    def publish(value, commit):
        run = Publication(spark, str(tmp_path))
        for name in ("first_part", "second_part"):
            run.write(spark.range(1).select(F.lit(value).alias("run")), "gold", name)
            if spark.catalog.databaseExists("gold") and spark.catalog.tableExists("gold.first_part"):
                seen.append((spark.table("gold.first_part").first()[0], spark.table("gold.second_part").first()[0]))
        if commit:
            run.commit()

    seen = []
    publish("a", commit=True)
    publish("b", commit=False)  # stops before its record
    publish("c", commit=True)
    assert seen == [("a", "a")] * 4
    assert [spark.table(f"gold.{n}").first()[0] for n in ("first_part", "second_part")] == ["c", "c"]
    spark.sql("DROP VIEW gold.first_part")
    spark.sql("DROP VIEW gold.second_part")


def test_publishing_one_relation_leaves_the_others(spark, small_dir):
    from strata import jobs
    from strata.plans.refresh import default_warehouse_root
    from strata.plans.publish import published_runs
    jobs.refresh_warehouse(spark, small_dir)
    before = published_runs(spark, default_warehouse_root(spark))
    rows = jobs.customer_report(spark, small_dir).count()
    after = published_runs(spark, default_warehouse_root(spark))
    assert {name for name in after if after[name] != before[name]} == {"customer_report"}
    assert spark.table("gold.customer_report").count() == rows


def test_daily_update_applies_each_delivery_once(spark, small_dir):
    from strata import jobs
    first = sorted(map(tuple, jobs.daily_warehouse_update(spark, small_dir).collect()))
    again = sorted(map(tuple, jobs.daily_warehouse_update(spark, small_dir).collect()))
    assert first == again
    assert len({total for layer, _, _, total in first if layer == "gold"}) == 1
    assert spark.table("gold.fact_sales").count() == {name: rows for _, name, rows, _ in first}["fact_sales"]


def test_refresh_writes_cleaned_order_lines_where_they_are_read(spark, small_dir, tmp_path, monkeypatch):
    from strata.plans.publish import Publication
    in_place, write = {}, Publication.write

    def noted(self, df, layer, name, **options):
        in_place[name] = options.get("in_place", False)
        return write(self, df, layer, name, **options)

    monkeypatch.setattr(Publication, "write", noted)
    refresh_warehouse(spark, small_dir, str(tmp_path / "warehouse"))
    assert in_place["silver_sales"] and in_place["fact_sales"]


def test_daily_update_writes_merged_order_lines_where_they_are_made(spark, small_dir, monkeypatch):
    from strata import jobs
    from strata.plans.publish import Publication
    in_place, write = {}, Publication.write

    def noted(self, df, layer, name, **options):
        in_place[name] = options.get("in_place", False)
        return write(self, df, layer, name, **options)

    monkeypatch.setattr(Publication, "write", noted)
    jobs.daily_warehouse_update(spark, small_dir)
    assert in_place["silver_sales"] and in_place["fact_sales"]
