"""Forecast and segmentation: exact on a made-up linear history, one segment per customer."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from petstar.operators.forecast import revenue_forecast
from petstar.operators.segments import customer_segments
from petstar.plans import analytics, star


def test_linear_monthly_history_is_extended_exactly(spark):
    # Made up for the test: one category whose monthly revenue grows by 10.00 a month.
    rows = [("Food", dt.date(2023, m, 15), Decimal(100 + 10 * m)) for m in range(1, 13)]
    typed = spark.createDataFrame(rows, "product_category string, sale_date date, sale_total_price decimal(18,2)")
    got = {r["month"]: r["forecast_revenue"] for r in revenue_forecast(typed).collect()}
    assert got == {dt.date(2024, 1, 1): Decimal("230.00"), dt.date(2024, 2, 1): Decimal("240.00"), dt.date(2024, 3, 1): Decimal("250.00")}


def test_every_customer_gets_one_segment(spark, sf_small):
    typed = star.typed_sales(spark, sf_small)
    seg = customer_segments(typed)
    emails = typed.where(F.col("customer_email").isNotNull() & (F.col("customer_email") != "")).select("customer_email").distinct()
    assert seg.count() == emails.count() == seg.select("customer_email").distinct().count()
    assert {r[0] for r in seg.select("segment").distinct().collect()} <= set(range(4))


def test_forecast_covers_every_category_for_three_months(spark, sf_small):
    out = analytics.revenue_forecast(spark, sf_small)
    cats = star.typed_sales(spark, sf_small).where(F.col("sale_date").isNotNull() & F.col("sale_total_price").isNotNull()).select("product_category").distinct().count()
    assert out.count() == 3 * cats
    assert out.where(F.col("forecast_revenue") < 0).count() == 0
