"""Mart jobs: each mart straight from typed sales, or all six from a stored star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petstar.operators import marts, star
from petstar.plans.star import read_star, typed_sales, write_star
from petstar.schema import MART_NAMES, MART_SORT_KEYS, STAR_TABLES
from petstar.session import published_root
from petstar.sinks.builds import Build, publish
from petstar.sinks.tables import write_sorted_table


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined-sales columns computed from the typed rows (keys are pure functions of the row)."""
    return star.sales_from_typed(typed_sales(spark, data_dir))


def mart_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_products(sales(spark, data_dir))


def mart_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_customers(sales(spark, data_dir))


def mart_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_time(sales(spark, data_dir))


def mart_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_stores(sales(spark, data_dir))


def mart_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_suppliers(sales(spark, data_dir))


def mart_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_quality(sales(spark, data_dir))


def all_marts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The six marts from one typed input; the product aggregate serves two marts."""
    return marts.build_marts(sales(spark, data_dir))


def marts_from_star(spark: SparkSession, build: Build) -> dict[str, DataFrame]:
    """The six marts from the stored star of ``build``."""
    return marts.marts_from_star(read_star(spark, build))


def write_marts(spark: SparkSession, built: dict[str, DataFrame], build: Build) -> DataFrame:
    """Store each mart of ``build`` ordered by its sort key; returns rows per mart, read back."""
    for name in MART_NAMES:
        write_sorted_table(built[name], build.path(name), MART_SORT_KEYS[name])
    return build.row_counts(spark, MART_NAMES, "mart_name")


def build_marts(spark: SparkSession, data_dir: str, root: str | None = None, database: str | None = None) -> DataFrame:
    """Store the star and its six marts as a new build under ``root``, and switch all their names to it together.

    ``root`` is the warehouse's folder of published tables unless given. Returns rows per mart.
    """
    build = Build(root or published_root(spark))
    write_star(typed_sales(spark, data_dir), build)
    counts = write_marts(spark, marts_from_star(spark, build), build)
    publish(spark, build, (*STAR_TABLES, *MART_NAMES), database)
    return counts
