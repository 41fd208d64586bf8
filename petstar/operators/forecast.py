"""Next-quarter monthly revenue per product category: a least-squares trend with a seasonal index.

Per category the monthly revenue series is fitted with ``regr_slope`` and
``regr_intercept`` over a month index, and each calendar month gets a
seasonal factor (its mean revenue over the category's mean) once the history
covers two full years. Everything runs on the per-category monthly table,
whose size is bounded by categories times months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petstar.functions.calendar import month_start

HORIZON = 3


def monthly_category_revenue(typed: DataFrame) -> DataFrame:
    dated = typed.where(F.col("sale_date").isNotNull() & F.col("sale_total_price").isNotNull())
    monthly = dated.groupBy("product_category", month_start("sale_date").alias("month")).agg(
        F.sum("sale_total_price").cast("double").alias("revenue")
    )
    return monthly.withColumn("t", (F.year("month") * 12 + F.month("month")).cast("double"))


def revenue_forecast(typed: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """(product_category, month, forecast_revenue, trend_slope, seasonal_factor, history_months)."""
    monthly = monthly_category_revenue(typed)
    fit = monthly.groupBy("product_category").agg(
        F.regr_slope("revenue", "t").alias("slope"),
        F.regr_intercept("revenue", "t").alias("intercept"),
        F.avg("revenue").alias("mean_revenue"),
        F.count(F.lit(1)).alias("history_months"),
        (F.max("t") - F.min("t") + 1).alias("span"),
    )
    season = monthly.groupBy("product_category", F.month("month").alias("calendar_month")).agg(
        F.avg("revenue").alias("month_mean")
    )
    # The months to forecast follow the last month of the whole input (a scalar subquery);
    # each category's fit row is expanded into its ``horizon`` months.
    last = monthly.agg(F.max("month")).scalar()
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    grid = (
        fit.select("*", steps.alias("k"))
        .withColumn("month", F.add_months(last, F.col("k")))
        .drop("k")
        .withColumn("calendar_month", F.month("month"))
    )
    with_season = grid.join(season, ["product_category", "calendar_month"], "left")
    t = (F.year("month") * 12 + F.month("month")).cast("double")
    trend = F.coalesce(F.col("intercept") + F.col("slope") * t, F.col("mean_revenue"))
    factor = F.when(
        (F.col("span") >= 24) & F.col("month_mean").isNotNull() & (F.col("mean_revenue") != 0),
        F.col("month_mean") / F.col("mean_revenue"),
    ).otherwise(F.lit(1.0))
    return with_season.select(
        "product_category",
        "month",
        F.greatest(trend * factor, F.lit(0.0)).cast("decimal(18,2)").alias("forecast_revenue"),
        F.col("slope").alias("trend_slope"),
        factor.alias("seasonal_factor"),
        F.col("history_months").cast("long").alias("history_months"),
    )
