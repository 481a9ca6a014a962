"""Edge cases of the cleaning rules, spans, bands and rankings, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions import (completed_years, div_trunc, join_names, normalize_country,
                              parse_int_date, repair_price, repair_sales, round_ratio,
                              strip_prefix, whole_months)
from strata.operators.dedup import drop_repeated_keys
from strata.operators.quality import orphan_rows
from strata.plans import analytics, rules, silver

D = dt.date


def test_sales_and_price_repair(spark):
    cases = [  # raw sales, quantity, raw price -> new sales, new price
        (20, 2, 10, 20, 10), (None, 2, 10, 20, 10), (-20, 2, 10, 20, 10),
        (20, 2, -10, 20, 10), (25, 2, None, 25, 12), (-25, 2, None, -25, -12),
        (20, 2, 0, 0, 10), (None, 2, -10, 20, None), (20, 0, None, 20, None),
        (None, 2, None, None, None),
    ]
    df = spark.createDataFrame([c[:3] for c in cases], "s int, q int, p int")
    got = df.select(repair_sales("s", "q", "p"), repair_price("s", "q", "p")).collect()
    assert [tuple(r) for r in got] == [c[3:] for c in cases]


def test_integer_dates(spark):
    df = spark.createDataFrame(
        [(20120229,), (0,), (-1,), (1998,), (None,), (20110231,), (20231301,), (99991231,)], "d int")
    got = [r[0] for r in df.select(parse_int_date("d")).collect()]
    assert got == [D(2012, 2, 29), None, None, None, None, None, None, D(9999, 12, 31)]


def test_integer_dates_match_calendar(spark):
    """Every day and month number around real and impossible dates of a few years."""
    values = [y * 10000 + m * 100 + d for y in (1000, 1900, 2000, 2023, 2024, 2100, 9999)
              for m in range(0, 14) for d in range(0, 33)]
    df = spark.createDataFrame([(v,) for v in values], "d int")
    got = {r[0]: r[1] for r in df.select("d", parse_int_date("d")).collect()}
    for v in values:
        y, m, d = v // 10000, v // 100 % 100, v % 100
        try:
            want = D(y, m, d)
        except ValueError:
            want = None
        assert got[v] == want, v


def test_strict_dates_fail_on_impossible_day(spark):
    df = spark.createDataFrame([(20110231,)], "d int")
    with pytest.raises(Exception):
        df.select(parse_int_date("d", strict=True)).collect()


def test_whole_months_and_years(spark):
    df = spark.createDataFrame(
        [(D(2011, 1, 31), D(2011, 2, 28)), (D(2011, 1, 15), D(2012, 1, 14)),
         (D(2011, 1, 15), D(2012, 1, 15)), (D(2000, 2, 29), D(2025, 1, 1))], "lo date, hi date")
    got = df.select(whole_months("lo", "hi"), completed_years("lo", "hi")).collect()
    assert [tuple(r) for r in got] == [(0, 0), (11, 0), (12, 1), (298, 24)]


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 200), (201, 200), (-1, 8), (5, 2), (-5, 2), (1, 3), (7, 0)],
                               "n long, d long")
    got = [r[0] for r in df.select(round_ratio("n", "d", 2)).collect()]
    assert got == [0.01, 1.01, -0.13, 2.5, -2.5, 0.33, None]
    whole = [r[0] for r in df.select(round_ratio("n", "d", 0)).collect()]
    assert whole == [0.0, 1.0, -0.0, 3.0, -3.0, 0.0, None]
    assert [r[0] for r in spark.createDataFrame([(2,), (3,)], "p int")
            .agg(round_ratio(F.sum("p"), F.count("p"), 0)).collect()] == [3.0]


def test_truncating_division(spark):
    df = spark.createDataFrame([(7, 2), (-7, 2), (7, -2), (5, 0), (None, 2)], "n int, d int")
    assert [r[0] for r in df.select(div_trunc("n", "d")).collect()] == [3, -3, -3, None, None]


def test_text_rules(spark):
    df = spark.createDataFrame(
        [(" de", "NASCU1", "A", None), ("", "nasCU1", None, None), (None, "CUNAS1", None, "B"),
         ("France ", "NAS", "A", "B")], "c string, k string, f string, l string")
    got = df.select(normalize_country("c", rules.COUNTRY), strip_prefix("k", "NAS"),
                    join_names("f", "l")).collect()
    assert [tuple(r) for r in got] == [
        ("Germany", "CU1", "A "), ("Unknown", "nasCU1", " "), ("Unknown", "CUNAS1", " B"),
        ("France ", "", "A B")]


def test_product_key_split_and_validity(spark):
    raw = spark.createDataFrame(
        [(1, "AB-CD-X-1", "n", None, "r ", D(2011, 7, 1), None),
         (2, "AB-CD-X-1", "n", 5, None, D(2012, 7, 1), D(2001, 1, 1)),
         (3, "AB", "m", -3, "s", D(2011, 1, 1), None)],
        "prd_id long, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt date, prd_end_dt date")
    got = {r.prd_id: r for r in silver.silver_products(raw).collect()}
    assert (got[1].cat_id, got[1].prd_key, got[1].prd_end_dt) == ("AB_CD", "X-1", D(2012, 6, 30))
    assert (got[2].prd_end_dt, got[2].prd_cost_coalesce, got[2].prd_line) == (None, 5, "Unknown")
    assert (got[1].prd_cost_coalesce, got[1].prd_line) == (0, "Road")
    assert (got[3].cat_id, got[3].prd_key, got[3].prd_cost_coalesce, got[3].prd_line) == \
        ("AB", "", -3, "Other Sales")


def test_drop_repeated_keys_keeps_nulls(spark):
    df = spark.createDataFrame([(1,), (2,), (2,), (None,), (None,)], "id long")
    assert sorted(drop_repeated_keys(df, "id").collect(), key=lambda r: (r[0] is None, r[0])) == \
        [(1,), (None,), (None,)]


def test_keep_first_keeps_latest_version(spark):
    df = spark.createDataFrame([(1, 1), (2, 1), (2, 5), (None, 1), (None, 2)], "id long, v long")
    kept = drop_repeated_keys(df, "id", keep="first", order=[F.col("v")]).collect()
    assert sorted((r.id is None, r.id, r.v) for r in kept) == \
        [(False, 1, 1), (False, 2, 5), (True, None, 1), (True, None, 2)]


def test_orphans_null_aware(spark):
    child = spark.createDataFrame([(1,), (9,), (None,)], "k long")
    parent = spark.createDataFrame([(1,)], "k long")
    parent_null = spark.createDataFrame([(1,), (None,)], "k long")
    assert [r.k for r in orphan_rows(child, "k", parent, "k").collect()] == [9]
    assert orphan_rows(child, "k", parent_null, "k").collect() == []
    assert [r.k for r in orphan_rows(child, "k", parent_null, "k", null_aware=False)
            .collect()] == [9]


def _fact(spark, rows):
    schema = ("order_number string, product_key string, product_name string, customer_id long, "
              "first_name string, last_name string, birthday date, order_date date, sales int, "
              "quantity int, filtered_price int, epx_category string, epx_sub_subcategory string")
    return spark.createDataFrame(rows, schema)


def test_year_over_year_skips_gaps(spark):
    rows = [("O1", "A", "a", 1, None, None, None, D(2010, 5, 1), 10, 1, 1, "C", "S"),
            ("O2", "A", "a", 1, None, None, None, D(2012, 5, 1), 30, 1, 1, "C", "S")]
    got = analytics.product_year_over_year(_fact(spark, rows)).collect()
    assert [(r.order_year, r.avg_sales, r.diff, r.below_above, r.previous_year_sales,
             r.prev_diff_commentary) for r in got] == [
        (D(2010, 1, 1), 20.0, -10.0, "BELOW AVG", None, "NO CHANGE"),
        (D(2012, 1, 1), 20.0, 10.0, "ABOVE AVG", 10, "INCREASE")]


def test_ranked_limit_keeps_gapped_ranks(spark):
    rows = [(f"O{i}", f"K{i}", name, 1, None, None, None, D(2020, 1, 1), s, 1, 1, "C", "S")
            for i, (name, s) in enumerate([("x", 1), ("y", 1), ("z", 2)])]
    fact = _fact(spark, rows)
    got = analytics.ranked_bottom_products(fact, 3).collect()
    assert [(r.product_name, r.rank_products) for r in got] == [("x", 1), ("y", 1), ("z", 3)]
    assert len(analytics.ranked_bottom_products(fact, 1).collect()) == 1
    top = analytics.top_products(fact, 2).collect()
    assert [r.product_name for r in top] == ["z", "x"]


def test_gender_preference_and_customer_dimension(spark):
    from strata.plans import gold
    customers = spark.createDataFrame(
        [(1, "K1", "Male"), (2, "K2", "Unknown"), (3, "K3", "Unknown")],
        "cst_id long, cst_key string, cst_gndr string").select(
            "cst_id", F.lit("f").alias("cst_firstname_trimmed"),
            F.lit("l").alias("cst_lastname_trimmed"), "cst_key",
            F.lit("Unknown").alias("cst_marital_status"), "cst_gndr",
            F.lit(None).cast("date").alias("cst_create_date"))
    demo = spark.createDataFrame([("K1", None, "Female"), ("K2", None, "Female")],
                                 "cid string, bdate date, gen string")
    loc = spark.createDataFrame([("K9", "X")], "cid string, cntry string")
    got = {r.customer_id: r for r in gold.dim_customers(customers, demo, loc).collect()}
    assert [got[i].gender for i in (1, 2, 3)] == ["Male", "Female", "Unknown"]
    assert sorted(r.table_key for r in got.values()) == [1, 2, 3]
    assert got[1].country is None
