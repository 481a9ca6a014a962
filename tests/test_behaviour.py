"""Purchase patterns, waits, visits, forecasts and doubled customers on hand-worked rows."""

from __future__ import annotations

import datetime as dt
import unicodedata
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from strata import jobs
from strata.operators.sessions import event_funnel
from strata.plans import behaviour, customers
from strata.plans.forecast import forecast_backtest, monthly_revenue_forecast
from strata.streaming.event_stream import ingest_events, visits_so_far

SALES = "sls_cust_id long, sls_order_dt date, sls_prd_key string"


def day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(n)


def follows(history: set[tuple], pattern: tuple) -> bool:
    at = dt.date.min
    for product in pattern:
        later = [d for d, p in history if p == product and d > at]
        if not later:
            return False
        at = min(later)
    return True


def test_patterns_equal_brute_force(spark):
    """Repeated lines, same-day purchases, repeated products and undated lines included."""
    lines = [(c, day((c * i * 7) % 5), "abcd"[(c + i * i) % 4]) for c in range(12) for i in range(6)]
    lines += lines[:9] + [(None, day(1), "a"), (3, None, "b"), (99, day(0), None)]
    histories = {}
    for c, at, product in lines:
        if c is not None and at is not None:
            histories.setdefault(c, set()).add((at, product))
    least = -(-len(histories) // 4)
    frequent, level = {}, [(p,) for p in "abcd"]
    while level:
        counts = {p: sum(follows(h, p) for h in histories.values()) for p in level}
        counts = {p: n for p, n in counts.items() if n >= least}
        frequent |= counts
        level = [(*p, q) for p in counts for q in "abcd"]
    expected = {p: (n, n / frequent[p[:-1]]) for p, n in frequent.items() if len(p) > 1}
    found = behaviour.next_purchase_patterns(spark.createDataFrame(lines, SALES), one_in=4).collect()
    assert expected and {tuple(r.products): (r.customers, r.next_share) for r in found} == expected
    assert behaviour.next_purchase_patterns(spark.createDataFrame([], SALES)).count() == 0


def test_waits_by_hand(spark):
    """Two waits end after 2 days, one after 5; three are running, for 0, 3 and 10 days."""
    orders = [(1, day(0)), (1, day(2)), (1, day(2)), (1, day(7)), (2, day(5)), (2, day(7)), (3, day(0)), (4, day(10)),
              (None, day(3)), (5, None), (6, dt.date(2025, 6, 1))]
    rows = behaviour.time_to_next_order(spark.createDataFrame(orders, "customer_id long, order_date date")).collect()
    assert [tuple(r)[:3] for r in sorted(rows)] == [(2, 6, 2), (5, 2, 1)]
    assert [r.still_waiting_share for r in sorted(rows)] == pytest.approx([4 / 6, 4 / 12])


def test_late_event_joins_two_visits(spark, tmp_path):
    """The stream's result after each stop equals that of all events at once."""
    def at(minute: float) -> dt.datetime:
        return dt.datetime(2024, 1, 1, 23, 0) + dt.timedelta(minutes=minute)

    schema, landing, state = "event_id long, ts timestamp_ntz, user_id long", str(tmp_path / "in"), str(tmp_path / "state")
    batches = [[(1, at(0), 7), (2, at(50), 7), (2, at(50), 7), (3, at(80), 7), (4, None, 7), (5, at(0), None)],
               [(9, at(100_000), 8), (3, at(80), 7)], [(6, at(25), 7)]]
    results = []
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        ingest_events(spark.readStream.schema(schema).parquet(landing), state)
        results.append({tuple(r) for r in visits_so_far(spark, state).collect()})
    other = (8, at(100_000), at(100_000), 1)
    assert results[0] == {(7, at(0), at(0), 1), (7, at(50), at(50), 1), (7, at(80), at(80), 1)}
    assert results[1] == results[0] | {other}
    assert results[2] == {(7, at(0), at(50), 3), (7, at(80), at(80), 1), other}


def test_funnel_needs_strict_order_within_a_day(spark):
    start = dt.datetime(2024, 1, 1, 22)
    steps = [(1, 0, "view"), (1, 1, "click"), (1, 24, "purchase"),          # exactly a day
             (2, 0, "view"), (2, 1, "click"), (2, 25, "purchase"),          # too late
             (3, 0, "view"), (3, 1, "click"), (3, 5, "view"), (3, 6, "click"), (3, 28, "purchase"),  # second view counts
             (4, 0, "view"), (4, 0, "click"), (4, 2, "purchase"),           # same instant
             (5, 0, "click"), (5, 1, "view"), (None, 0, "view")]
    rows = [(user, start + dt.timedelta(hours=h), kind) for user, h, kind in steps]
    frame = spark.createDataFrame(rows, "user_id long, ts timestamp_ntz, event_type string")
    found = event_funnel(frame, ["view", "click", "purchase"])
    assert [tuple(r) for r in found.collect()] == [(1, "view", 5, 1.0), (2, "click", 3, 0.6), (3, "purchase", 2, 0.4)]
    assert [tuple(r)[2:] for r in event_funnel(frame.limit(0), ["view", "click"]).collect()] == [(0, None), (0, None)]


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_doubled_customers_equal_comparison_of_all_pairs(spark):
    """All misspellings of made-up people by up to two edits, spread over names and dates."""
    names = ["anna", "ana", "nna", "anne", "annaa", "aanna", "hannah", "Jos\u00e9", "Jose\u0301", " ANNA "]
    lasts, dates = ["smith", "smiht", "smyth", "smit"], ["2001-01-12", "2001-11-02", "2001-10-12", "2011-01-13", "1999-01-12"]
    people = [(i, f"K{i}", names[i % 10], lasts[i // 10 % 4], dates[i // 40]) for i in range(200)]
    people += [(500, "K500", None, "smith", dates[0]), (501, "K501", " ", "smith", dates[0]), (502, "K0", "x", "smith", dates[0])]
    crm = spark.createDataFrame([p[:4] for p in people],
                                "cst_id long, cst_key string, cst_firstname_trimmed string, cst_lastname_trimmed string")
    born = [(p[1], dt.date.fromisoformat(p[4])) for p in people] + [("K7", dt.date(1999, 1, 12)), ("K8", None)]
    found = customers.same_customer_candidates(crm, spark.createDataFrame(born, "cid string, bdate date"))
    by_key = {}
    for key, date in born:
        by_key.setdefault(key, set()).add(str(date)) if date else None
    clean = [(p[0], p[1], unicodedata.normalize("NFC", p[2].strip().lower()), p[3]) for p in people if p[2] and p[2].strip()]
    expected = {}
    for a, b in combinations(clean, 2):
        distance = edits(a[2], b[2]) + edits(a[3], b[3]) + min(edits(x, y) for x in by_key[a[1]] for y in by_key[b[1]])
        if distance <= 2:
            expected[a[0], b[0]] = distance
    assert len(expected) > 500 and {(r.customer_a, r.customer_b): r.distance for r in found.collect()} == expected


def test_forecast_starts_after_the_whole_history_and_is_never_negative(spark):
    """A category that stopped selling early is forecast for the same months as all others."""
    sales = [("bikes", dt.date(2023, 1 + m, 5), 100) for m in range(12)]
    sales += [("maps", dt.date(2023, 1 + m, 5), 90 - 30 * m) for m in range(3)] + [("new", dt.date(2023, 12, 1), 5)]
    fact = spark.createDataFrame(sales, "epx_category string, order_date date, sales int")
    rows = monthly_revenue_forecast(fact).collect()
    assert {r.forecast_month for r in rows} == {dt.date(2024, m, 1) for m in (1, 2, 3)} and len(rows) == 9
    assert all(r.forecast_revenue >= 0 for r in rows)
    assert {r.history_months for r in rows if r.epx_category == "maps"} == {12}
    scored = {r.epx_category: r for r in forecast_backtest(fact).collect()}
    assert scored["new"].mean_abs_error is None and scored["bikes"].mean_abs_error == pytest.approx(0)


def test_subtotals_add_up(spark, small_dir):
    rows = jobs.sales_subtotals(spark, small_dir)
    levels = rows.groupBy("all_years", "all_countries", "all_categories").agg(F.sum("total_sales").alias("s")).collect()
    assert len(levels) == 8 and len({r.s for r in levels}) == 1
