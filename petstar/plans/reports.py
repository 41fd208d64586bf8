"""Report jobs: the fourteen reports, each over its mart built from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petstar.operators import reports
from petstar.operators.marts import all_partials, mart_row_counts
from petstar.plans import marts


def report_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per mart, without ranking or storing the marts."""
    return mart_row_counts(all_partials(marts.sales(spark, data_dir)))


def report_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_top_products(marts.mart_products(spark, data_dir))


def report_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_category_revenue(marts.mart_products(spark, data_dir))


def report_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_top_customers(marts.mart_customers(spark, data_dir))


def report_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_customers_by_country(marts.mart_customers(spark, data_dir))


def report_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_sales_trend(marts.mart_time(spark, data_dir))


def report_top_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_top_stores(marts.mart_stores(spark, data_dir))


def report_city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_city_revenue(marts.mart_stores(spark, data_dir))


def report_store_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_store_country_revenue(marts.mart_stores(spark, data_dir))


def report_top_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_top_suppliers(marts.mart_suppliers(spark, data_dir))


def report_supplier_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_supplier_country_revenue(marts.mart_suppliers(spark, data_dir))


def report_best_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_best_rated(marts.mart_quality(spark, data_dir))


def report_worst_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_worst_rated(marts.mart_quality(spark, data_dir))


def report_most_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_most_reviewed(marts.mart_quality(spark, data_dir))
