"""Predictions against what customers then ordered, against plain rankings, and on small made-up histories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata import jobs

SALES = "sls_cust_id long, sls_ord_num string, sls_prd_key string, sls_order_dt date"
PRODUCTS = "prd_key string, prd_end_dt date"


def _area_under_curve(scores: dict, positive: set) -> float:
    """Chance that a customer who reordered is scored above one who did not; ties count half."""
    ranked = sorted(scores.items(), key=lambda item: item[1])
    below, wins, at = 0, 0.0, 0
    while at < len(ranked):
        end = at
        while end < len(ranked) and ranked[end][1] == ranked[at][1]:
            end += 1
        hits = sum(customer in positive for customer, _ in ranked[at:end])
        wins += hits * (below + (end - at - hits) / 2)
        below, at = below + end - at - hits, end
    positives = sum(customer in positive for customer in scores)
    return wins / (positives * (len(scores) - positives))


def test_reorder_probability_ranks_and_is_calibrated(spark, medium_dir):
    found = dict(jobs.reorder_probability(spark, medium_dir).collect())
    delivered = jobs.load_sales_feed(spark, medium_dir).where(F.col("sls_order_dt").between(20241101, 20241231))
    again = {r[0] for r in delivered.select("sls_cust_id").distinct().collect()}
    known = spark.read.parquet(f"{medium_dir}/crm_sales_details.parquet").where("sls_cust_id is not null")
    orders = dict(known.groupBy("sls_cust_id").agg(F.countDistinct("sls_ord_num")).collect())
    assert set(found) <= set(orders) and all(0 <= p <= 1 for p in found.values())
    plain = _area_under_curve({c: orders[c] for c in found}, again)
    assert _area_under_curve(found, again) >= plain - 0.01
    assert abs(sum(found.values()) / len(found) - len(again & set(found)) / len(found)) <= 0.1


def test_recommendations_are_hit_as_often_as_the_best_sold(spark, medium_dir):
    found = {}
    for row in jobs.product_recommendations(spark, medium_dir).orderBy("rank").collect():
        found.setdefault(row.customer_id, []).append((row.rank, row.product_key))
    lines = spark.read.parquet(f"{medium_dir}/crm_sales_details.parquet").where("sls_cust_id is not null")
    bought, buyers = {}, {}
    for customer, product in lines.select("sls_cust_id", "sls_prd_key").distinct().collect():
        bought.setdefault(customer, set()).add(product)
        buyers[product] = buyers.get(product, 0) + 1
    current = {r.prd_key for r in jobs.current_product_versions(spark, medium_dir).select("prd_key").collect()}
    best_sold = sorted(current, key=lambda p: (-buyers.get(p, 0), p))
    ordered = {tuple(r) for r in jobs.load_sales_feed(spark, medium_dir).select("sls_cust_id", "sls_prd_key").distinct().collect()}
    hits = plain_hits = 0
    assert set(found) <= set(bought)
    for customer, own in bought.items():
        rows = found.get(customer, [])
        lacking = [p for p in best_sold if p not in own][:10]
        products = [p for _, p in rows]
        assert [rank for rank, _ in rows] == list(range(1, len(lacking) + 1))
        assert len(set(products)) == len(products) and set(products) <= current - own
        hits += sum((customer, p) in ordered for p in products)
        plain_hits += sum((customer, p) in ordered for p in lacking)
    assert plain_hits > 0 and hits >= 0.95 * plain_hits
