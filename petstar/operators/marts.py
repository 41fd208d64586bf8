"""The six report marts, each split into an additive partial aggregate and a finishing step.

``*_partials`` reduces sales rows to one row per mart group holding only sums
and counts. Partials of disjoint inputs merge by adding them
(:func:`merge_partials`), so a mart can be refreshed from new rows alone.
``finish_*`` turns merged partials into the mart: rounded means, global ranks,
group totals, previous-period changes and the correlation. Those whole-table
values are recomputed from the partials (one row per group), never from
history.

All marts read the columns of the joined sales rows (``star.SALES_COLUMNS``),
whether they come from the star join or straight from typed sales.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petstar.functions.arithmetic import div_half_up, pct_change
from petstar.functions.calendar import month_start, year_start
from petstar.operators.ranking import global_rank, group_total
from petstar.operators.star import join_dimensions
from petstar.schema import UNKNOWN
from petstar.session import checkpoint_dir

MONEY = "decimal(18,2)"


def _or_unknown(name: str, alias: str | None = None) -> Column:
    return F.coalesce(F.col(name), F.lit(UNKNOWN)).alias(alias or name)


# Group keys and additive measures of each mart's partial aggregate.
PARTIAL_KEYS: dict[str, tuple[str, ...]] = {
    "products": ("product_name", "product_category"),
    "customers": ("customer_email", "country"),
    "time": ("period_type", "period_start"),
    "stores": ("store_name", "city", "country"),
    "suppliers": ("supplier_name", "supplier_country"),
}

PARTIAL_MEASURES: dict[str, tuple[str, ...]] = {
    "products": (
        "sales_count", "units_sold", "units_n", "revenue", "revenue_n", "rating_sum", "rating_n", "reviews_sum", "reviews_n",
    ),
    "customers": ("order_count", "total_spent", "spent_n"),
    "time": ("order_count", "units_sold", "units_n", "revenue", "revenue_n"),
    "stores": ("order_count", "revenue", "revenue_n"),
    "suppliers": ("order_count", "revenue", "revenue_n", "price_sum", "price_n"),
}

# How many values each sum holds: a sum of none is NULL, not zero.
SUMMED_VALUES: dict[str, str] = {
    "units_sold": "units_n",
    "revenue": "revenue_n",
    "total_spent": "spent_n",
    "rating_sum": "rating_n",
    "reviews_sum": "reviews_n",
    "price_sum": "price_n",
}


def product_partials(sales: DataFrame) -> DataFrame:
    """Per (product_name, product_category), NULL kept as a group."""
    return sales.groupBy("product_name", "product_category").agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.sum(F.col("quantity").cast("long")).alias("units_sold"),
        F.count("quantity").alias("units_n"),
        F.sum("total_price").alias("revenue"),
        F.count("total_price").alias("revenue_n"),
        F.sum("product_rating").alias("rating_sum"),
        F.count("product_rating").alias("rating_n"),
        F.sum(F.col("product_reviews").cast("long")).alias("reviews_sum"),
        F.count("product_reviews").alias("reviews_n"),
    )


def customer_partials(sales: DataFrame) -> DataFrame:
    """Per customer email and country, each 'unknown' when NULL."""
    keyed = sales.select(_or_unknown("customer_email"), _or_unknown("customer_country", "country"), "total_price")
    return keyed.groupBy("customer_email", "country").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_price").alias("total_spent"),
        F.count("total_price").alias("spent_n"),
    )


def time_partials(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per month and per year of the sale date, in one pass; undated sales form a NULL period.

    With ``by``, the sums are kept apart for each value of those columns.
    """
    d = F.col("sale_date")
    periods = F.array(
        F.struct(F.lit("month").alias("period_type"), month_start(d).alias("period_start")),
        F.struct(F.lit("year").alias("period_type"), year_start(d).alias("period_start")),
    )
    stacked = sales.select(*by, F.inline(periods), "quantity", "total_price")
    return stacked.groupBy(*by, "period_type", "period_start").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum(F.col("quantity").cast("long")).alias("units_sold"),
        F.count("quantity").alias("units_n"),
        F.sum("total_price").alias("revenue"),
        F.count("total_price").alias("revenue_n"),
    )


def store_partials(sales: DataFrame) -> DataFrame:
    """Per store name, city and country, each 'unknown' when NULL."""
    keyed = sales.select(
        _or_unknown("store_name"),
        _or_unknown("store_city", "city"),
        _or_unknown("store_country", "country"),
        "total_price",
    )
    return keyed.groupBy("store_name", "city", "country").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_price").alias("revenue"),
        F.count("total_price").alias("revenue_n"),
    )


def supplier_partials(sales: DataFrame) -> DataFrame:
    """Per supplier name and country, each 'unknown' when NULL."""
    keyed = sales.select(_or_unknown("supplier_name"), _or_unknown("supplier_country"), "total_price", "product_price")
    return keyed.groupBy("supplier_name", "supplier_country").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_price").alias("revenue"),
        F.count("total_price").alias("revenue_n"),
        F.sum("product_price").alias("price_sum"),
        F.count("product_price").alias("price_n"),
    )


PARTIALS = {
    "products": product_partials,
    "customers": customer_partials,
    "time": time_partials,
    "stores": store_partials,
    "suppliers": supplier_partials,
}


def all_partials(sales: DataFrame) -> dict[str, DataFrame]:
    """The five partial aggregates (products serve both the product and the quality mart)."""
    return {name: fn(sales) for name, fn in PARTIALS.items()}


def merge_partials(kind: str, *parts: DataFrame) -> DataFrame:
    """Add partial aggregates of disjoint inputs; a sum stays NULL only when all its inputs are."""
    keys = PARTIAL_KEYS[kind]
    measures = PARTIAL_MEASURES[kind]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    merged = union.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])
    return merged.select(*keys, *[_restore_type(kind, m) for m in measures])


def subtract_partials(kind: str, stored: DataFrame, removed: DataFrame) -> DataFrame:
    """The partial aggregates ``stored`` without the rows that ``removed`` sums up, which must be among theirs.

    Groups left without rows disappear, and a sum left without values is NULL again.
    """
    keys = PARTIAL_KEYS[kind]
    measures = PARTIAL_MEASURES[kind]
    taken = removed.select(*keys, *[(-F.col(m)).alias(m) for m in measures])
    left = merge_partials(kind, stored, taken).where(F.col(measures[0]) > 0)
    counted = lambda m: F.when(F.col(SUMMED_VALUES[m]) > 0, F.col(m)).alias(m) if m in SUMMED_VALUES else F.col(m)
    return left.select(*keys, *[counted(m) for m in measures])


def _restore_type(kind: str, m: str) -> Column:
    if m in ("sales_count", "order_count", "units_sold", "reviews_sum") or m.endswith("_n"):
        return F.col(m).cast("long").alias(m)
    return F.col(m)


def _money(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast(MONEY)


def _mean_rating(p: DataFrame) -> Column:
    return div_half_up(F.col("rating_sum"), F.col("rating_n"), 6, numerator_scale=2).cast("double")


def _mean_reviews(p: DataFrame) -> Column:
    return div_half_up(F.col("reviews_sum"), F.col("reviews_n"), 2)


def _ticket(total: str, count: str) -> Column:
    return div_half_up(F.col(total), F.col(count), 2, numerator_scale=2)


def finish_products(partials: DataFrame) -> DataFrame:
    """mart_products: rounded means, global units rank and category revenue."""
    base = partials.select(
        "product_name",
        "product_category",
        F.col("sales_count").cast("long").alias("sales_count"),
        F.col("units_sold").cast("long").alias("units_sold"),
        _money("revenue").alias("revenue"),
        _mean_rating(partials).alias("average_rating"),
        _mean_reviews(partials).alias("average_reported_review_count"),
    )
    ranked = global_rank(
        base,
        [
            F.col("units_sold").desc_nulls_last(),
            F.col("product_category").asc_nulls_first(),
            F.col("product_name").asc_nulls_first(),
        ],
        "sales_rank",
    )
    totals = group_total(ranked, ["product_category"], "revenue", "category_revenue")
    return totals.select(
        "product_name",
        "product_category",
        "sales_count",
        "units_sold",
        "revenue",
        "average_rating",
        "average_reported_review_count",
        "sales_rank",
        _money("category_revenue").alias("category_revenue"),
    )


def finish_customers(partials: DataFrame) -> DataFrame:
    """mart_customers: average ticket, spend rank and customers per country."""
    base = partials.select(
        "customer_email",
        "country",
        F.col("order_count").cast("long").alias("order_count"),
        _money("total_spent").alias("total_spent"),
        _ticket("total_spent", "order_count").alias("average_ticket"),
    )
    ranked = global_rank(
        base,
        [F.col("total_spent").desc_nulls_last(), F.col("customer_email").asc(), F.col("country").asc()],
        "spend_rank",
    )
    counted = group_total(ranked, ["country"], "order_count", "country_customer_count", how="count")
    return counted.select(
        "customer_email",
        "country",
        "order_count",
        "total_spent",
        "average_ticket",
        "spend_rank",
        F.col("country_customer_count").cast("long").alias("country_customer_count"),
    )


def finish_time(partials: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """mart_time: average ticket and change from the previous observed period of the same type.

    The window covers one row per calendar period, so its size is bounded by
    the calendar, not by the data. With ``by``, there is a mart for each value of those columns.
    """
    w = Window.partitionBy(*by, "period_type").orderBy(F.col("period_start").asc_nulls_first())
    base = partials.select(
        *by,
        "period_type",
        "period_start",
        F.col("order_count").cast("long").alias("order_count"),
        F.col("units_sold").cast("long").alias("units_sold"),
        _money("revenue").alias("revenue"),
        _ticket("revenue", "order_count").alias("average_ticket"),
    )
    prev = base.withColumn("previous_revenue", F.lag("revenue").over(w))
    return prev.select(
        *by,
        "period_type",
        "period_start",
        "order_count",
        "units_sold",
        "revenue",
        "average_ticket",
        "previous_revenue",
        _money(F.col("revenue") - F.col("previous_revenue")).alias("revenue_change"),
        pct_change("revenue", "previous_revenue").cast("decimal(18,6)").alias("revenue_change_pct"),
    )


def finish_stores(partials: DataFrame) -> DataFrame:
    """mart_stores: average ticket, revenue rank, city and country totals."""
    base = partials.select(
        "store_name",
        "city",
        "country",
        F.col("order_count").cast("long").alias("order_count"),
        _money("revenue").alias("revenue"),
        _ticket("revenue", "order_count").alias("average_ticket"),
    )
    ranked = global_rank(
        base,
        [F.col("revenue").desc_nulls_last(), F.col("country").asc(), F.col("city").asc(), F.col("store_name").asc()],
        "revenue_rank",
    )
    with_city = group_total(ranked, ["city", "country"], "revenue", "city_revenue")
    with_country = group_total(with_city, ["country"], "revenue", "country_revenue")
    return with_country.select(
        "store_name",
        "city",
        "country",
        "order_count",
        "revenue",
        "average_ticket",
        "revenue_rank",
        _money("city_revenue").alias("city_revenue"),
        _money("country_revenue").alias("country_revenue"),
    )


def finish_suppliers(partials: DataFrame) -> DataFrame:
    """mart_suppliers: mean product price (rounded to 6, then 2 places), revenue rank, country total."""
    mean6 = div_half_up(F.col("price_sum"), F.col("price_n"), 6, numerator_scale=2)
    base = partials.select(
        "supplier_name",
        "supplier_country",
        F.col("order_count").cast("long").alias("order_count"),
        _money("revenue").alias("revenue"),
        F.round(mean6, 2).cast(MONEY).alias("average_product_price"),
    )
    ranked = global_rank(
        base,
        [F.col("revenue").desc_nulls_last(), F.col("supplier_country").asc(), F.col("supplier_name").asc()],
        "revenue_rank",
    )
    totals = group_total(ranked, ["supplier_country"], "revenue", "country_revenue")
    return totals.select(
        "supplier_name",
        "supplier_country",
        "order_count",
        "revenue",
        "average_product_price",
        "revenue_rank",
        _money("country_revenue").alias("country_revenue"),
    )


def rating_units_correlation(groups: DataFrame) -> DataFrame:
    """One row: sample Pearson correlation of mean rating and units over product groups, NULL read as 0.

    NULL when there are fewer than two groups or either column is constant;
    the min/max guard avoids a spurious value from floating-point residue.
    """
    x = F.coalesce(F.col("average_rating"), F.lit(0.0))
    y = F.coalesce(F.col("units_sold"), F.lit(0)).cast("double")
    pairs = groups.select(x.alias("x"), y.alias("y"))
    defined = (F.count(F.lit(1)) >= 2) & (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    # covar / (sd * sd) instead of corr(), which divides by zero on a constant column under ANSI.
    r = F.try_divide(F.covar_samp("x", "y"), F.stddev_samp("x") * F.stddev_samp("y"))
    return pairs.agg(F.when(defined, r).alias("rating_sales_correlation"))


def finish_quality(partials: DataFrame) -> DataFrame:
    """mart_quality: best, worst and review ranks plus the rating-to-units correlation."""
    base = partials.select(
        "product_name",
        "product_category",
        _mean_rating(partials).alias("average_rating"),
        _mean_reviews(partials).alias("average_reported_review_count"),
        F.col("units_sold").cast("long").alias("units_sold"),
    )
    ties = [F.col("product_name").asc_nulls_first(), F.col("product_category").asc_nulls_first()]
    best = global_rank(base, [F.col("average_rating").desc_nulls_last(), *ties], "best_rating_rank")
    worst = global_rank(best, [F.col("average_rating").asc_nulls_last(), *ties], "worst_rating_rank")
    reviews = global_rank(
        worst, [F.col("average_reported_review_count").desc_nulls_last(), *ties], "review_count_rank"
    )
    # One value over all groups, attached as a scalar subquery (computed once, no join).
    corr = rating_units_correlation(base).scalar()
    out = reviews.withColumn("rating_sales_correlation", corr)
    return out.select(
        "product_name",
        "product_category",
        "average_rating",
        "average_reported_review_count",
        "units_sold",
        "best_rating_rank",
        "worst_rating_rank",
        "review_count_rank",
        "rating_sales_correlation",
    )


def finish_all(partials: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All six marts from the five partial aggregates."""
    return {
        "mart_products": finish_products(partials["products"]),
        "mart_customers": finish_customers(partials["customers"]),
        "mart_time": finish_time(partials["time"]),
        "mart_stores": finish_stores(partials["stores"]),
        "mart_suppliers": finish_suppliers(partials["suppliers"]),
        "mart_quality": finish_quality(partials["products"]),
    }


def mart_products(sales: DataFrame) -> DataFrame:
    return finish_products(product_partials(sales))


def mart_customers(sales: DataFrame) -> DataFrame:
    return finish_customers(customer_partials(sales))


def mart_time(sales: DataFrame) -> DataFrame:
    return finish_time(time_partials(sales))


def mart_stores(sales: DataFrame) -> DataFrame:
    return finish_stores(store_partials(sales))


def mart_suppliers(sales: DataFrame) -> DataFrame:
    return finish_suppliers(supplier_partials(sales))


def mart_quality(sales: DataFrame) -> DataFrame:
    return finish_quality(product_partials(sales))


# The partial aggregate that holds each mart's groups.
MART_PARTIALS = {
    "mart_products": "products",
    "mart_customers": "customers",
    "mart_time": "time",
    "mart_stores": "stores",
    "mart_suppliers": "suppliers",
    "mart_quality": "products",
}

# The dimensions whose attributes each partial aggregate reads.
PARTIAL_DIMENSIONS = {
    "products": ["dim_product"],
    "customers": ["dim_customer"],
    "time": [],
    "stores": ["dim_store"],
    "suppliers": ["dim_supplier", "dim_product"],
}


def _from_stored(partials: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All six marts; ranks read their input several times, so the partials are computed once and stored."""
    checkpoint_dir(partials["time"].sparkSession)
    return finish_all({kind: partial.checkpoint() for kind, partial in partials.items()})


def build_marts(sales: DataFrame) -> dict[str, DataFrame]:
    """All six marts from joined sales rows; the product aggregate is shared by two marts."""
    return _from_stored(all_partials(sales))


def marts_from_star(star: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """All six marts from star tables, each joining only the dimensions that it reads."""
    return _from_stored({kind: PARTIALS[kind](join_dimensions(star, dims)) for kind, dims in PARTIAL_DIMENSIONS.items()})


def mart_row_counts(partials: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per mart, counted on the partial aggregates (a mart has one row per partial group)."""
    frames = [
        partials[kind].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(mart).alias("mart"), "row_count")
        for mart, kind in MART_PARTIALS.items()
    ]
    return reduce(DataFrame.union, frames).coalesce(1)
