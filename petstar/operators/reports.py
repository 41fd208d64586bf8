"""Reports over the marts.

Ranks are stored in the marts and never shared, so a top-k report is a
filter on the rank (pushed into the mart scan) plus a sort of at most k rows.
Repeated group totals are collapsed by taking their maximum, never summed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_by_rank(mart: DataFrame, rank: str, k: int) -> DataFrame:
    """Rows with ``rank`` 1..k, in rank order."""
    return mart.where(F.col(rank) <= F.lit(k)).orderBy(rank)


def repeated_total(mart: DataFrame, keys: Sequence[str], total: str, name: str | None = None) -> DataFrame:
    """One row per key with the total its rows repeat, sorted by the keys ascending, NULL first."""
    out = mart.groupBy(*keys).agg(F.max(total).alias(name or total))
    return out.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def report_top_products(mart_products: DataFrame) -> DataFrame:
    return top_by_rank(mart_products, "sales_rank", 10)


def report_category_revenue(mart_products: DataFrame) -> DataFrame:
    return repeated_total(mart_products, ["product_category"], "category_revenue")


def report_top_customers(mart_customers: DataFrame) -> DataFrame:
    return top_by_rank(mart_customers, "spend_rank", 10)


def report_customers_by_country(mart_customers: DataFrame) -> DataFrame:
    return repeated_total(mart_customers, ["country"], "country_customer_count", "customer_count")


def report_sales_trend(mart_time: DataFrame) -> DataFrame:
    return mart_time.orderBy(F.col("period_type").asc(), F.col("period_start").asc_nulls_first())


def report_top_stores(mart_stores: DataFrame) -> DataFrame:
    return top_by_rank(mart_stores, "revenue_rank", 5)


def report_city_revenue(mart_stores: DataFrame) -> DataFrame:
    out = mart_stores.groupBy("city", "country").agg(F.max("city_revenue").alias("city_revenue"))
    return out.orderBy(F.col("country").asc_nulls_first(), F.col("city").asc_nulls_first())


def report_store_country_revenue(mart_stores: DataFrame) -> DataFrame:
    return repeated_total(mart_stores, ["country"], "country_revenue")


def report_top_suppliers(mart_suppliers: DataFrame) -> DataFrame:
    return top_by_rank(mart_suppliers, "revenue_rank", 5)


def report_supplier_country_revenue(mart_suppliers: DataFrame) -> DataFrame:
    return repeated_total(mart_suppliers, ["supplier_country"], "country_revenue")


def report_best_rated(mart_quality: DataFrame) -> DataFrame:
    return top_by_rank(mart_quality, "best_rating_rank", 10)


def report_worst_rated(mart_quality: DataFrame) -> DataFrame:
    return top_by_rank(mart_quality, "worst_rating_rank", 10)


def report_most_reviewed(mart_quality: DataFrame) -> DataFrame:
    return top_by_rank(mart_quality, "review_count_rank", 10)
