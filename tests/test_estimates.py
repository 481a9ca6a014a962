"""Estimates and the forecast, checked against exact answers and held-out months."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from strata import jobs
from strata.plans import estimates, forecast
from strata.plans.warehouse import Warehouse


def test_buyers_within_two_percent(spark, medium_dir):
    fact = Warehouse(spark, medium_dir).fact
    exact = {r[0]: r[1] for r in fact.where(F.col("order_date").isNotNull())
             .groupBy(F.trunc("order_date", "month")).agg(F.countDistinct("customer_id")).collect()}
    got = {r.order_month: r.buyers for r in jobs.approx_buyers_by_month(spark, medium_dir).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.02 * n, month


def test_percentiles_within_rank_tolerance(spark, medium_dir):
    fact = Warehouse(spark, medium_dir).fact
    values: dict[int, list[int]] = {}
    for r in estimates.order_values(fact).collect():
        values.setdefault(r.order_year, []).append(r.order_value)
    got = {r.order_year: r for r in jobs.order_value_percentiles(spark, medium_dir).collect()}
    assert set(got) == set(values)
    for year, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[year].orders == n
        for target, est in ((0.5, got[year].p50), (0.9, got[year].p90), (0.99, got[year].p99)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks, (year, target, est)
            assert any(abs(rank / n - target) <= 0.01 + 1 / n for rank in ranks), (year, target)


def test_frequent_products_are_exact(spark, medium_dir):
    fact = Warehouse(spark, medium_dir).fact
    keyed = fact.where(F.col("sales_product_key").isNotNull())
    total = keyed.count()
    counts = {r[0]: r[1] for r in keyed.groupBy("sales_product_key").count().collect()}
    got = {r.sales_product_key: r.line_share for r in
           jobs.approx_top_products(spark, medium_dir).collect()}
    for key, n in counts.items():
        share = n / total
        if share >= 0.01:
            assert abs(got[key] - share) <= 0.0005
        if share < 0.009:
            assert key not in got


def _monthly_fact(spark, months, value_of):
    rows = []
    for cat in ("Bikes", None):
        for i in range(months):
            day = dt.date(2020 + i // 12, i % 12 + 1, 15)
            rows.append((cat, day, int(value_of(cat, i))))
    return spark.createDataFrame(rows, "epx_category string, order_date date, sales int")


def test_forecast_recovers_trend_and_season(spark):
    """A series that is exactly trend plus a month-of-year pattern is continued exactly."""
    season = [0, 5, -5, 10, -10, 0, 3, -3, 0, 0, 0, 0]

    def value(cat, i):
        base = 1000 if cat else 400
        slope = 20 if cat else -2
        return base + slope * i + season[i % 12]

    fact = _monthly_fact(spark, 36, value)
    out = forecast.monthly_revenue_forecast(fact, horizon=3).collect()
    assert len(out) == 6
    # the seasonal pattern sums to zero, so the line is exact and effects are exact
    for r in out:
        i = 35 + r.months_ahead
        assert math.isclose(r.forecast_revenue, value(r.epx_category, i), abs_tol=1e-6), r


def test_forecast_beats_flat_mean_on_held_out_months(spark, medium_dir):
    """Fit on all but the last 6 months of real sales, score those months."""
    fact = Warehouse(spark, medium_dir).fact.where(F.col("order_date").isNotNull())
    last = fact.agg(F.max(F.trunc("order_date", "month"))).first()[0]
    cutoff = F.add_months(F.lit(last), -5)
    train = fact.where(F.trunc("order_date", "month") < cutoff)
    held = forecast.monthly_revenue(fact.where(F.trunc("order_date", "month") >= cutoff)) \
        .select(F.col("epx_category").alias("h_cat"), "month", "revenue")
    pred = forecast.monthly_revenue_forecast(train, horizon=6) \
        .select(F.col("epx_category").alias("p_cat"), "forecast_month", "forecast_revenue")
    means = forecast.monthly_revenue(train).groupBy(F.col("epx_category").alias("m_cat")) \
        .agg(F.avg("revenue").alias("m"))
    scored = (held.join(pred, F.col("h_cat").eqNullSafe(F.col("p_cat"))
                        & (F.col("month") == F.col("forecast_month")))
              .join(means, F.col("h_cat").eqNullSafe(F.col("m_cat")))
              .select((F.col("revenue") - F.col("forecast_revenue")).alias("e"),
                      (F.col("revenue") - F.col("m")).alias("b")))
    errors = scored.agg(F.sum(F.abs("e")), F.sum(F.abs("b")), F.count("*")).first()
    assert errors[2] > 0
    assert errors[0] < errors[1], errors


def test_backtest_is_exact_on_a_clean_series(spark):
    season = [0, 5, -5, 10, -10, 0, 3, -3, 0, 0, 0, 0]
    fact = _monthly_fact(spark, 40, lambda cat, i: (900 if cat else 300) + 7 * i + season[i % 12])
    rows = forecast.forecast_backtest(fact, holdout=6).collect()
    assert len(rows) == 2
    for r in rows:
        assert r.held_out_months == 6
        assert abs(r.mean_abs_error) < 1e-6 and r.flat_mean_abs_error > 0


def test_backtest_on_sales_beats_flat_mean(spark, medium_dir):
    rows = jobs.forecast_backtest(spark, medium_dir).collect()
    assert rows
    total = sum(r.mean_abs_error * r.held_out_months for r in rows)
    flat = sum(r.flat_mean_abs_error * r.held_out_months for r in rows)
    assert total < flat
