"""Sketch-based jobs stay within their promised error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from petstar.plans import analytics, star


def _typed(spark, data_dir):
    return star.typed_sales(spark, data_dir)


def test_distinct_customers_within_five_percent(spark, sf_mid):
    est = {r[0]: r[1] for r in analytics.approx_distinct_customers(spark, sf_mid).collect()}
    exact = {
        r[0]: r[1]
        for r in _typed(spark, sf_mid).groupBy("store_country").agg(F.count_distinct("customer_email")).collect()
    }
    assert est.keys() == exact.keys()
    for country, n in exact.items():
        assert abs(est[country] - n) <= 0.05 * n


def test_ticket_quantiles_are_observed_amounts_near_their_rank(spark, odd):
    typed = _typed(spark, odd).where(F.col("sale_total_price").isNotNull())
    amounts: dict = {}
    for cat, v in typed.select("product_category", "sale_total_price").collect():
        amounts.setdefault(cat, []).append(v)
    for row in analytics.approx_ticket_quantiles(spark, odd).collect():
        values = amounts[row["product_category"]]
        assert row["lines"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[col]
            assert v in values
            share = sum(1 for x in values if x <= v) / len(values)
            assert abs(share - q) <= 0.01 or len(values) < 100


def test_heavy_products_found_and_light_ones_left_out(spark, sf_mid, odd):
    for data_dir in (sf_mid, odd):
        typed = _typed(spark, data_dir)
        n = typed.count()
        exact = {(r[0], r[1]): r[2] for r in typed.groupBy("product_name", "product_category").count().collect()}
        est = {(r[0], r[1]): r[2] for r in analytics.approx_heavy_products(spark, data_dir).collect()}
        for group, count in exact.items():
            if count > 0.01 * n:
                assert group in est
            if count <= 0.009 * n:
                assert group not in est
        for group, e in est.items():
            assert abs(e - exact[group]) <= 0.001 * n


def test_heavy_products_with_many_small_tasks(spark, odd):
    spread = _typed(spark, odd).repartition(37)
    from petstar.operators.sketches import heavy_groups

    est = {(r[0], r[1]): r[2] for r in heavy_groups(spread, k=50).collect()}
    exact = {(r[0], r[1]): r[2] for r in spread.groupBy("product_name", "product_category").count().collect()}
    n = sum(exact.values())
    for group, e in est.items():
        assert exact[group] - n / 51 <= e <= exact[group]
