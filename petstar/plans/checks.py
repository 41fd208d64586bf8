"""Integrity-check and profile jobs over the star and marts built from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petstar.operators import checks, star
from petstar.plans.marts import all_marts
from petstar.plans.star import typed_sales


def _star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return star.star_tables(typed_sales(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_unique(_star(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_not_null({**_star(spark, data_dir), **all_marts(spark, data_dir)})


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _star(spark, data_dir)
    return checks.check_foreign_keys(t["fact_sales"], t)


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_ranges(_star(spark, data_dir)["dim_product"], all_marts(spark, data_dir))


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = typed_sales(spark, data_dir)
    return checks.reconcile_totals(typed, star.fact_sales(typed), all_marts(spark, data_dir))


def profile_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = typed_sales(spark, data_dir)
    return checks.profile_distinct(typed, star.dim_product(typed))
