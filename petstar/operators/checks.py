"""Integrity checks that return tables of violations (empty when the data is sound).

Parquet enforces no keys, so uniqueness, presence, referential integrity and
value ranges are checked by Spark jobs. Every check aggregates before it
compares, so a hot key costs one partial-aggregate row per task, not a
shuffle of all its rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petstar.schema import DIM_DATE_COLUMNS, ENTITY_DIMENSIONS, MART_NAMES, MART_NULLABLE_COLUMNS


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _as_text(c: str) -> F.Column:
    return F.col(c).cast("string")


# Primary keys of the star: the key of each entity dimension, both calendar keys, the sale key.
STAR_UNIQUE_KEYS: tuple[tuple[str, str], ...] = tuple((d.table, d.key) for d in ENTITY_DIMENSIONS) + (
    ("dim_date", "date_key"),
    ("dim_date", "full_date"),
    ("fact_sales", "sale_key"),
)


def check_unique(tables: Mapping[str, DataFrame], keys: Iterable[tuple[str, str]] = STAR_UNIQUE_KEYS) -> DataFrame:
    """One row per (table_name, key_column, key_value) occurring more than once, with occurrences."""
    frames = []
    for table, column in keys:
        counted = tables[table].groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
        frames.append(
            counted.where(F.col("occurrences") > 1).select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("key_column"),
                _as_text(column).alias("key_value"),
                "occurrences",
            )
        )
    return _union(frames)


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """(table_name, column_name, null_rows) for the listed columns having NULLs, from one pass over ``df``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = counts.unpivot([], list(columns), "column_name", "null_rows")
    return long.where(F.col("null_rows") > 0).select(F.lit(table).alias("table_name"), "column_name", "null_rows")


def required_columns(tables: Mapping[str, DataFrame]) -> dict[str, list[str]]:
    """Columns each star or mart table declares non-null."""
    req: dict[str, list[str]] = {d.table: [d.key] for d in ENTITY_DIMENSIONS}
    req["dim_date"] = list(DIM_DATE_COLUMNS)
    req["fact_sales"] = ["sale_key", "source_file", "source_row"]
    for m in MART_NAMES:
        if m in tables:
            req[m] = [c for c in tables[m].columns if c not in MART_NULLABLE_COLUMNS]
    return {t: cols for t, cols in req.items() if t in tables}


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (table_name, column_name) among required columns with at least one NULL."""
    return _union([null_counts(tables[t], t, cols) for t, cols in required_columns(tables).items()])


# Fact foreign keys and the dimension each refers to.
FOREIGN_KEYS: tuple[tuple[str, str], ...] = tuple((d.key, d.table) for d in ENTITY_DIMENSIONS) + (
    ("date_key", "dim_date"),
)


def check_foreign_keys(fact: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Non-NULL fact keys without a dimension row: (fk_column, key_value, fact_rows).

    The fact's keys are first reduced to one row per distinct value, so the
    anti join shuffles distinct keys, never every fact row.
    """
    frames = []
    for key, table in FOREIGN_KEYS:
        used = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("fact_rows"))
        orphans = used.join(dims[table].select(key), key, "left_anti")
        frames.append(orphans.select(F.lit(key).alias("fk_column"), _as_text(key).alias("key_value"), "fact_rows"))
    return _union(frames)


# Largest magnitude a NUMERIC(6,2) rating can hold.
RATING_LIMIT = "9999.99"
COUNT_COLUMNS = ("sales_count", "order_count", "units_sold", "country_customer_count")


def check_ranges(dim_product: DataFrame, marts: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, violations) for values outside their declared range; NULL is no violation."""
    frames = [
        dim_product.agg(F.count_if(F.abs("rating") > F.lit(RATING_LIMIT).cast("decimal(6,2)")).alias("violations")).select(
            F.lit("dim_product").alias("table_name"), F.lit("rating").alias("column_name"), "violations"
        )
    ]
    for m in MART_NAMES:
        cols = [c for c in COUNT_COLUMNS if c in marts[m].columns]
        counts = marts[m].agg(*[F.count_if(F.col(c) < 0).alias(c) for c in cols])
        frames.append(
            counts.unpivot([], cols, "column_name", "violations").select(
                F.lit(m).alias("table_name"), "column_name", "violations"
            )
        )
    return _union(frames).where(F.col("violations") > 0)


def reconcile_totals(typed: DataFrame, fact: DataFrame, marts: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, units and revenue per layer, so losses between layers show as unequal figures."""
    money = "decimal(18,2)"

    def layer(name: str, df: DataFrame, rows, units, revenue) -> DataFrame:
        return df.agg(
            (rows if rows is not None else F.lit(None)).cast("long").alias("rows"),
            (units if units is not None else F.lit(None)).cast("long").alias("units"),
            (revenue if revenue is not None else F.lit(None)).cast(money).alias("revenue"),
        ).select(F.lit(name).alias("layer"), "rows", "units", "revenue")

    n = F.count(F.lit(1))
    time = marts["mart_time"]
    frames = [
        layer("raw", typed, n, F.sum("sale_quantity"), F.sum("sale_total_price")),
        layer("fact", fact, n, F.sum("quantity"), F.sum("total_price")),
        layer("mart_products", marts["mart_products"], F.sum("sales_count"), F.sum("units_sold"), F.sum("revenue")),
        layer("mart_customers", marts["mart_customers"], F.sum("order_count"), None, F.sum("total_spent")),
        layer("mart_stores", marts["mart_stores"], F.sum("order_count"), None, F.sum("revenue")),
        layer("mart_suppliers", marts["mart_suppliers"], F.sum("order_count"), None, F.sum("revenue")),
        layer("mart_quality", marts["mart_quality"], None, F.sum("units_sold"), None),
        layer("mart_time_month", time.where(F.col("period_type") == "month"), F.sum("order_count"), F.sum("units_sold"), F.sum("revenue")),
        layer("mart_time_year", time.where(F.col("period_type") == "year"), F.sum("order_count"), F.sum("units_sold"), F.sum("revenue")),
    ]
    return _union(frames).coalesce(1)


def profile_distinct(typed: DataFrame, dim_product: DataFrame) -> DataFrame:
    """One row of distinct counts; each is its own aggregate (a scalar subquery), so no count is expanded across the others."""

    def distinct_of(cols: Sequence[str], name: str, where=None) -> Column:
        src = typed if where is None else typed.where(where)
        return src.select(*cols).distinct().agg(F.count(F.lit(1))).scalar().alias(name)

    return typed.sparkSession.range(1).select(
        distinct_of(["sale_date"], "sale_dates", F.col("sale_date").isNotNull()),
        distinct_of(["product_name", "product_category"], "product_groups"),
        dim_product.agg(F.count(F.lit(1))).scalar().alias("product_snapshots"),
        distinct_of(["customer_email"], "emails", F.col("customer_email").isNotNull()),
        distinct_of(["source_file"], "files"),
        distinct_of(["source_file", "source_row"], "sale_identities"),
    )
