"""Star-schema jobs over the raw sales table of a data folder.

Each function takes a session and the folder holding ``pet_sale_rows`` and
returns a lazy DataFrame, except :func:`build_star_schema`, which writes the
seven tables and returns their row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petstar.operators import cleaning, star
from petstar.schema import LINEAGE_FIELDS, STAR_TABLES
from petstar.session import published_root
from petstar.sinks.builds import Build, publish
from petstar.sinks.clustering import ROWS_PER_FILE, digest_range, value_ranges, write_clustered
from petstar.sources.tables import sale_rows


def typed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.typed_sales(sale_rows(spark, data_dir))


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_customer(typed_sales(spark, data_dir))


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_seller(typed_sales(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_product(typed_sales(spark, data_dir))


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_store(typed_sales(spark, data_dir))


def dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_supplier(typed_sales(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_date(typed_sales(spark, data_dir))


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.fact_sales(typed_sales(spark, data_dir))


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows joined to their product, customer, store and supplier snapshots."""
    t = star.star_tables(typed_sales(spark, data_dir))
    return star.star_join(t)


def write_star(typed: DataFrame, build: Build, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Write the seven star tables of ``build``, dimensions first; returns rows per table, read back.

    ``typed`` comes from a stored table. No field belongs to two dimensions, so
    each of them scans and parses only its own fields, which costs less than
    keeping all typed rows. The fact is laid out so that reading one date, one
    customer or one product skips most files.
    """
    tables = star.star_tables(typed)
    for name in STAR_TABLES[:-1]:
        tables[name].write.parquet(build.path(name))
    fact = tables["fact_sales"]
    ranges = [value_ranges(fact, ["sale_date"])["sale_date"], digest_range("customer_key"), digest_range("product_key")]
    write_clustered(fact, build.path("fact_sales"), ranges, typed.count(), "sale_key", rows_per_file, LINEAGE_FIELDS)
    return build.row_counts(typed.sparkSession, STAR_TABLES)


def read_star(spark: SparkSession, build: Build) -> dict[str, DataFrame]:
    """The seven stored star tables of ``build``."""
    return {name: build.read(spark, name) for name in STAR_TABLES}


def build_star_schema(spark: SparkSession, data_dir: str, root: str | None = None, database: str | None = None) -> DataFrame:
    """Type the raw rows, store the star as a new build under ``root`` and switch its seven names to it.

    ``root`` is the warehouse's folder of published tables unless given. Returns rows per table.
    """
    build = Build(root or published_root(spark))
    counts = write_star(typed_sales(spark, data_dir), build)
    publish(spark, build, STAR_TABLES, database)
    return counts
