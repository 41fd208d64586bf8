"""Analytics jobs over typed sales of a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petstar.operators import analytics, baskets, cleaning, forecast, identity, profiles, repurchase, segments, sketches, star
from petstar.plans.marts import mart_quality
from petstar.plans.star import typed_sales
from petstar.session import run_dir
from petstar.sinks.keyed import KeyedTables
from petstar.sources.tables import read_table, sale_rows


def _typed_with_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.typed_sales(sale_rows(spark, data_dir), keep=["landed_at"])


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.customer_rfm(typed_sales(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.cohort_retention(typed_sales(spark, data_dir))


def seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.seller_performance(typed_sales(spark, data_dir))


def category_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.category_month_growth(typed_sales(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_products_per_category(typed_sales(spark, data_dir))


def discount_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.discount_lines(typed_sales(spark, data_dir))


def refund_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.refund_summary(typed_sales(spark, data_dir))


def expired_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.expired_product_sales(typed_sales(spark, data_dir))


def product_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.product_rating_trend(typed_sales(spark, data_dir))


def geo_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.geo_revenue_rollup(typed_sales(spark, data_dir))


def mart_time_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.mart_time_filled(typed_sales(spark, data_dir))


def weekday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.weekday_sales(typed_sales(spark, data_dir))


def pet_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.pet_affinity(typed_sales(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.product_price_history(typed_sales(spark, data_dir))


def store_daily_sales(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Store daily sales per store email, partitioned by sale month, in the new folder ``target``; return the table."""
    target = target or run_dir(spark, "store_daily_sales")
    daily = analytics.store_daily_sales(typed_sales(spark, data_dir))
    by_day = daily.repartitionByRange("sale_date", "store_email").withColumn("sale_month", F.date_format("sale_date", "yyyy-MM"))
    by_day.write.partitionBy("sale_month").parquet(target)
    return spark.read.parquet(target).select(*daily.columns)


def latest_product_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.latest_product_stock(_typed_with_landing(spark, data_dir))


def merge_customer_profiles(typed: DataFrame, root: str) -> DataFrame:
    """Merge the records of new files into the stored profiles under ``root``, and return these: one row per email.

    Only buckets of emails that the files name are rewritten. Merging a file again changes nothing.
    """
    table = KeyedTables(root, "customer_email")
    table.merge("states", profiles.profile_states(typed), profiles.merge_profile_states, {"profiles": profiles.latest_profiles})
    return _stored_or(table, "profiles", profiles.latest_profiles(profiles.profile_states(typed)))


def merge_customer_history(typed: DataFrame, root: str) -> DataFrame:
    """Merge new files into the stored history under ``root``, and return it: one row per email and version.

    A file may land late: versions that it splits or ends are rewritten. Merging a file again changes nothing.
    """
    table = KeyedTables(root, "customer_email")
    table.merge("states", profiles.file_states(typed), profiles.merge_file_states, {"history": profiles.history})
    return _stored_or(table, "history", profiles.history(profiles.file_states(typed)))


def _stored_or(table: KeyedTables, name: str, empty: DataFrame) -> DataFrame:
    """The stored rows of ``name``, or ``empty`` while there are none."""
    stored = table.read(empty.sparkSession, name)
    return empty if stored is None else stored


def customer_latest_profile(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge all landed files into the customer profiles stored under ``root`` (default: a new folder in the warehouse)."""
    return merge_customer_profiles(_typed_with_landing(spark, data_dir), root or run_dir(spark, "customer_profiles"))


def customer_history_scd2(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge all landed files into the customer history stored under ``root`` (default: a new folder in the warehouse)."""
    return merge_customer_history(_typed_with_landing(spark, data_dir), root or run_dir(spark, "customer_history"))


def basket_rules(spark: SparkSession, data_dir: str, min_support: str = baskets.MIN_SUPPORT) -> DataFrame:
    """Products bought together, from till receipts."""
    return baskets.basket_rules(read_table(spark, data_dir, "basket_lines"), min_support)


def rating_units_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rating_units_regression(mart_quality(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_customers(typed_sales(spark, data_dir))


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_ticket_quantiles(typed_sales(spark, data_dir))


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.heavy_groups(typed_sales(spark, data_dir))


def customer_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = typed_sales(spark, data_dir)
    return identity.customer_entity_resolution(typed, star.dim_customer(typed))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = typed_sales(spark, data_dir)
    resolution = identity.customer_entity_resolution(typed, star.dim_customer(typed))
    return identity.customer_lifetime_value(typed, resolution)


def product_identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.product_identity_components(typed_sales(spark, data_dir))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.revenue_forecast(typed_sales(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.customer_segments(typed_sales(spark, data_dir))


def customer_repurchase_score(
    spark: SparkSession, data_dir: str, cutoff: dt.date = repurchase.CUTOFF, horizon_days: int = repurchase.HORIZON_DAYS
) -> DataFrame:
    """For campaigns: how likely each customer is to buy again within ``horizon_days`` from ``cutoff`` on."""
    return repurchase.repurchase_scores(typed_sales(spark, data_dir), cutoff, horizon_days)


def store_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.store_month_growth(typed_sales(spark, data_dir))


def supplier_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.supplier_category_mix(typed_sales(spark, data_dir))
