"""Star schema: hash-keyed entity dimensions, the observed-date dimension, the fact and the star join.

A dimension row is an attribute snapshot, keyed by the SHA-256 of its typed
attributes. Because the key is a pure function of the row, the fact computes
its foreign keys in place with one shuffle-free projection: no lookup join is
needed to load the fact.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petstar.functions.calendar import date_key, iso_day_of_week, is_weekend
from petstar.functions.keys import hash_key, hash_keys
from petstar.schema import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SELLER,
    DIM_STORE,
    DIM_SUPPLIER,
    ENTITY_DIMENSIONS,
    DimensionSpec,
)


def entity_key(spec: DimensionSpec):
    """The dimension key computed from a typed sales row."""
    return hash_key(*spec.sources)


def dimension(typed: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One row per distinct attribute tuple (NULL equal to NULL), keyed by its hash.

    Deduplication runs on the attributes, with map-side partial aggregation, and
    only the surviving tuples are hashed. Two tuples whose encodings collide keep
    separate rows, so the uniqueness check reports the collision.
    """
    attrs = typed.select(*[F.col(s).alias(a) for a, s in spec.attributes]).distinct()
    return attrs.select(hash_key(*[a for a, _ in spec.attributes]).alias(spec.key), *[a for a, _ in spec.attributes])


def dim_customer(typed: DataFrame) -> DataFrame:
    return dimension(typed, DIM_CUSTOMER)


def dim_seller(typed: DataFrame) -> DataFrame:
    return dimension(typed, DIM_SELLER)


def dim_product(typed: DataFrame) -> DataFrame:
    return dimension(typed, DIM_PRODUCT)


def dim_store(typed: DataFrame) -> DataFrame:
    return dimension(typed, DIM_STORE)


def dim_supplier(typed: DataFrame) -> DataFrame:
    return dimension(typed, DIM_SUPPLIER)


def dim_date(typed: DataFrame) -> DataFrame:
    """One row per distinct non-NULL sale date, with calendar attributes; gaps are not filled."""
    d = F.col("full_date")
    dates = typed.select(F.col("sale_date").alias("full_date")).where(d.isNotNull()).distinct()
    return dates.select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month"),
        F.dayofmonth(d).cast("int").alias("day"),
        F.quarter(d).cast("int").alias("quarter"),
        F.weekofyear(d).cast("int").alias("iso_week"),
        iso_day_of_week(d).alias("iso_day_of_week"),
        is_weekend(d).alias("is_weekend"),
    )


def fact_sales(typed: DataFrame) -> DataFrame:
    """One fact row per typed row: sale key, lineage, five entity keys, date key, source ids and measures."""
    # The product's key waits for a second step. It hashes the product's id, which the fact keeps as well, and Spark
    # computes fields that one step uses twice in a step before it: one method for all fields, too long for the JVM to compile.
    first = [spec for spec in ENTITY_DIMENSIONS if spec is not DIM_PRODUCT]
    keys = hash_keys(("source_file", "source_row"), *[spec.sources for spec in first])
    keyed = typed.select("*", keys.alias("__keys"))
    entity_keys = {spec.key: F.col("__keys")[i] for i, spec in enumerate(first, 1)} | {DIM_PRODUCT.key: entity_key(DIM_PRODUCT)}
    return keyed.select(
        F.col("__keys")[0].alias("sale_key"),
        F.col("source_file"),
        F.col("source_row"),
        *[entity_keys[spec.key].alias(spec.key) for spec in ENTITY_DIMENSIONS],
        date_key("sale_date").alias("date_key"),
        F.col("sale_date"),
        F.col("sale_customer_id").alias("source_customer_id"),
        F.col("sale_seller_id").alias("source_seller_id"),
        F.col("sale_product_id").alias("source_product_id"),
        F.col("sale_quantity").alias("quantity"),
        F.col("sale_total_price").alias("total_price"),
    )


def star_tables(typed: DataFrame) -> dict[str, DataFrame]:
    """The seven star tables of one typed input, dimensions first."""
    return {
        "dim_customer": dim_customer(typed),
        "dim_seller": dim_seller(typed),
        "dim_product": dim_product(typed),
        "dim_store": dim_store(typed),
        "dim_supplier": dim_supplier(typed),
        "dim_date": dim_date(typed),
        "fact_sales": fact_sales(typed),
    }


# Columns of the joined sales rows that the marts read.
SALES_COLUMNS = (
    "sale_key",
    "sale_date",
    "quantity",
    "total_price",
    "product_name",
    "product_category",
    "product_price",
    "product_rating",
    "product_reviews",
    "customer_email",
    "customer_country",
    "store_name",
    "store_city",
    "store_country",
    "supplier_name",
    "supplier_country",
)


# For each dimension that marts read: its key, and its attributes under their names in the joined sales rows.
JOINED_ATTRIBUTES = {
    "dim_product": (
        "product_key",
        {
            "name": "product_name",
            "category": "product_category",
            "price": "product_price",
            "rating": "product_rating",
            "reviews": "product_reviews",
        },
    ),
    "dim_customer": ("customer_key", {"email": "customer_email", "country": "customer_country"}),
    "dim_store": ("store_key", {"name": "store_name", "city": "store_city", "country": "store_country"}),
    "dim_supplier": ("supplier_key", {"name": "supplier_name", "country": "supplier_country"}),
}


def join_dimensions(star: Mapping[str, DataFrame], names: Iterable[str]) -> DataFrame:
    """Each row of the star's fact with the attributes of its snapshot in each named dimension.

    The dimensions are as large as the fact, but Spark's estimates, made from the
    size of compressed files and the share of columns read, can be small enough
    for a broadcast, which gathers a whole dimension in the driver's memory.
    So the joins always shuffle on the hash keys (uniformly spread) and merge,
    and adaptive execution splits any skewed key. Digests are shuffled as bytes,
    which are half as long as their hexadecimal text.
    """
    names = list(names)
    keys = [JOINED_ATTRIBUTES[name][0] for name in names]
    digests = [F.unhex(key).alias(key) for key in ("sale_key", *keys)]
    joined = star["fact_sales"].select(*digests, "sale_date", "quantity", "total_price")
    for name, key in zip(names, keys):
        attributes = [F.col(c).alias(alias) for c, alias in JOINED_ATTRIBUTES[name][1].items()]
        joined = joined.join(star[name].select(F.unhex(key).alias(key), *attributes).hint("merge"), key)
    return joined.drop(*keys).withColumn("sale_key", F.lower(F.hex("sale_key")))


def star_join(star: Mapping[str, DataFrame]) -> DataFrame:
    """Inner-join each fact row to its product, customer, store and supplier snapshot.

    Seller and date are not joined, so undated sales stay.
    """
    return join_dimensions(star, JOINED_ATTRIBUTES).select(*SALES_COLUMNS)


def sales_from_typed(typed: DataFrame) -> DataFrame:
    """The star join's rows computed straight from typed sales, with no join.

    A dimension's attributes are the row's own typed values (the key is their
    hash), so when the star and the marts come from the same typed input the
    four joins are redundant and are skipped.
    """
    return typed.select(
        hash_key("source_file", "source_row").alias("sale_key"),
        F.col("sale_date"),
        F.col("sale_quantity").alias("quantity"),
        F.col("sale_total_price").alias("total_price"),
        "product_name",
        "product_category",
        "product_price",
        "product_rating",
        "product_reviews",
        "customer_email",
        "customer_country",
        "store_name",
        "store_city",
        "store_country",
        "supplier_name",
        "supplier_country",
    )
