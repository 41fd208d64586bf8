"""Analytics over typed sales: customers, sellers, products, calendar, geography and prices.

Every job is aggregations and windows. Where a measure needs a distinct count
beside plain sums, it is computed in two aggregation steps (first per
(key, value), then per key) instead of one expanded aggregate, and windows
only ever partition results whose size is bounded by a calendar or by the
values of one product, never by the number of sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petstar.functions.arithmetic import div_half_up, pct_change
from petstar.functions.calendar import iso_day_of_week, is_weekend, month_start, months_between_starts
from petstar.functions.parse import parse_int
from petstar.operators.ranking import global_rank
from petstar.schema import UNKNOWN

MONEY = "decimal(18,2)"


def _money(c: Column) -> Column:
    return c.cast(MONEY)


def _long(c: Column) -> Column:
    return c.cast("long")


def _has_email() -> Column:
    e = F.col("customer_email")
    return e.isNotNull() & (e != F.lit(""))


def customer_rfm(typed: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per customer email."""
    per_day = (
        typed.where(_has_email())
        .groupBy("customer_email", "sale_date")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("sale_total_price").alias("spent"))
    )
    per_customer = per_day.groupBy("customer_email").agg(
        _long(F.sum("n")).alias("frequency"),
        _long(F.count("sale_date")).alias("active_days"),
        _money(F.sum("spent")).alias("monetary"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
    )
    # The latest sale date of the whole input, as a scalar subquery.
    as_of = typed.agg(F.max("sale_date")).scalar()
    out = per_customer.withColumn("as_of", as_of)
    return out.select(
        "customer_email",
        "frequency",
        "active_days",
        "monetary",
        "first_sale",
        "last_sale",
        F.datediff("as_of", "last_sale").cast("int").alias("recency_days"),
    )


def cohort_retention(typed: DataFrame) -> DataFrame:
    """Customers of each first-purchase month still buying N months later."""
    active = (
        typed.where(_has_email() & F.col("sale_date").isNotNull())
        .select("customer_email", month_start("sale_date").alias("month"))
        .distinct()
    )
    # A customer's months are bounded by the calendar, so this window stays small per email.
    first = F.min("month").over(Window.partitionBy("customer_email"))
    tagged = active.select("month", first.alias("cohort_month"))
    counts = tagged.groupBy("cohort_month", months_between_starts("month", "cohort_month").alias("months_since")).agg(
        _long(F.count(F.lit(1))).alias("active_customers")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "months_since", "active_customers", size.alias("cohort_size"))


def seller_performance(typed: DataFrame) -> DataFrame:
    """Seller mart: rows, units, revenue and distinct stores per seller email, with a revenue rank."""
    keyed = typed.select(
        F.coalesce("seller_email", F.lit(UNKNOWN)).alias("seller_email"), "store_email", "sale_quantity", "sale_total_price"
    )
    per_store = keyed.groupBy("seller_email", "store_email").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("sale_quantity").cast("long")).alias("units"),
        F.sum("sale_total_price").alias("revenue"),
    )
    per_seller = per_store.groupBy("seller_email").agg(
        _long(F.sum("n")).alias("order_count"),
        _long(F.sum("units")).alias("units_sold"),
        _money(F.sum("revenue")).alias("revenue"),
        _long(F.count("store_email")).alias("stores"),
    )
    return global_rank(
        per_seller, [F.col("revenue").desc_nulls_last(), F.col("seller_email").asc()], "revenue_rank"
    ).select("seller_email", "order_count", "units_sold", "revenue", "stores", "revenue_rank")


def category_month_growth(typed: DataFrame) -> DataFrame:
    """Monthly revenue per category with change from the category's previous observed month."""
    monthly = (
        typed.where(F.col("sale_date").isNotNull())
        .groupBy("product_category", month_start("sale_date").alias("month"))
        .agg(_money(F.sum("sale_total_price")).alias("revenue"))
    )
    prev = F.lag("revenue").over(Window.partitionBy("product_category").orderBy("month"))
    with_prev = monthly.withColumn("previous_revenue", prev)
    return with_prev.select(
        "product_category",
        "month",
        "revenue",
        "previous_revenue",
        pct_change("revenue", "previous_revenue").alias("revenue_change_pct"),
    )


def top_products_per_category(typed: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` product names with most units inside each category.

    The rank filter over ``row_number`` lets Spark keep only the top rows of
    each category inside every task before the window's shuffle.
    """
    units = typed.groupBy("product_category", "product_name").agg(
        _long(F.sum(F.coalesce(F.col("sale_quantity"), F.lit(0)).cast("long"))).alias("units_sold")
    )
    w = Window.partitionBy("product_category").orderBy(F.col("units_sold").desc(), F.col("product_name").asc_nulls_first())
    ranked = units.withColumn("category_rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("category_rank") <= k).select("product_category", "product_name", "units_sold", "category_rank")


def discount_lines(typed: DataFrame) -> DataFrame:
    """Sale lines whose amount differs from unit price times quantity, with the discount percentage."""
    rows = typed.where(
        F.col("product_price").isNotNull() & F.col("sale_quantity").isNotNull() & F.col("sale_total_price").isNotNull()
    )
    list_amount = (F.col("product_price") * F.col("sale_quantity")).cast(MONEY)
    with_list = rows.select("source_file", "source_row", list_amount.alias("list_amount"), "sale_total_price")
    diff = with_list.where(F.col("list_amount") != F.col("sale_total_price"))
    pct = div_half_up(
        (F.col("list_amount") - F.col("sale_total_price")) * F.lit(100),
        F.col("list_amount"),
        2,
        numerator_scale=2,
        denominator_scale=2,
    )
    return diff.select("source_file", "source_row", "list_amount", "sale_total_price", pct.alias("discount_pct"))


def refund_summary(typed: DataFrame) -> DataFrame:
    """Monthly returns (negative amounts) and free lines (zero amounts) per store country."""
    rows = typed.where(F.col("sale_date").isNotNull() & F.col("sale_total_price").isNotNull())
    amount = F.col("sale_total_price")
    out = rows.groupBy("store_country", month_start("sale_date").alias("month")).agg(
        _long(F.count(F.lit(1))).alias("lines"),
        _long(F.count_if(amount < 0)).alias("refund_lines"),
        _money(-F.coalesce(F.sum(F.when(amount < 0, amount)), F.lit(0))).alias("refunded"),
        _long(F.count_if(amount == 0)).alias("zero_lines"),
    )
    return out.withColumn("refund_share", F.col("refund_lines").cast("double") / F.col("lines").cast("double"))


def expired_product_sales(typed: DataFrame) -> DataFrame:
    """Product groups sold after their expiry date: lines, units, first and last such sale, days past."""
    late = typed.where(
        F.col("sale_date").isNotNull()
        & F.col("product_expiry_date").isNotNull()
        & (F.col("sale_date") > F.col("product_expiry_date"))
    )
    return late.groupBy("product_name", "product_category").agg(
        _long(F.count(F.lit(1))).alias("lines"),
        _long(F.sum("sale_quantity")).alias("units"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
        F.max(F.datediff("sale_date", "product_expiry_date")).cast("int").alias("max_days_past"),
    )


def product_rating_trend(typed: DataFrame) -> DataFrame:
    """Monthly mean shown rating per product group and its change from the previous month present."""
    monthly = (
        typed.where(F.col("sale_date").isNotNull())
        .groupBy("product_name", "product_category", month_start("sale_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count("product_rating").alias("rated_lines"),
            F.sum("product_rating").alias("rating_sum"),
        )
    )
    avg = div_half_up(F.col("rating_sum"), F.col("rated_lines"), 6, numerator_scale=2).cast("double")
    base = monthly.select(
        "product_name", "product_category", "month", _long(F.col("lines")).alias("lines"),
        _long(F.col("rated_lines")).alias("rated_lines"), avg.alias("average_rating"),
    )
    w = Window.partitionBy("product_name", "product_category").orderBy("month")
    return base.withColumn("rating_change", F.col("average_rating") - F.lag("average_rating").over(w))


def geo_revenue_rollup(typed: DataFrame) -> DataFrame:
    """Store revenue rolled up store → city → country → total in one grouping-sets aggregate."""
    keyed = typed.select(
        F.coalesce("store_country", F.lit(UNKNOWN)).alias("country"),
        F.coalesce("store_city", F.lit(UNKNOWN)).alias("city"),
        F.coalesce("store_name", F.lit(UNKNOWN)).alias("store_name"),
        "sale_total_price",
    )
    rolled = keyed.rollup("country", "city", "store_name").agg(
        _long(F.count(F.lit(1))).alias("sales"),
        _money(F.sum("sale_total_price")).alias("revenue"),
        F.grouping_id().alias("gid"),
    )
    level = (
        F.when(F.col("gid") == 0, "store").when(F.col("gid") == 1, "city").when(F.col("gid") == 3, "country").otherwise("total")
    )
    return rolled.select(level.alias("level"), "country", "city", "store_name", "sales", "revenue")


def mart_time_filled(typed: DataFrame) -> DataFrame:
    """Every calendar month from the first to the last sale, empty months as zero, with the previous month."""
    dated = typed.where(F.col("sale_date").isNotNull())
    monthly = dated.groupBy(month_start("sale_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("sale_total_price").alias("rev")
    )
    # The calendar between the first and last month: bounded by time, not by data volume.
    span = monthly.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month"))
    filled = months.join(monthly, "month", "left").select(
        "month",
        _long(F.coalesce(F.col("n"), F.lit(0))).alias("order_count"),
        _money(F.coalesce(F.col("rev"), F.lit(0))).alias("revenue"),
    )
    prev = F.lag("revenue").over(Window.orderBy("month"))
    out = filled.withColumn("previous_revenue", prev)
    return out.withColumn("revenue_change", _money(F.col("revenue") - F.col("previous_revenue")))


def weekday_sales(typed: DataFrame) -> DataFrame:
    """Sales by ISO weekday (Monday 1 .. Sunday 7)."""
    dated = typed.where(F.col("sale_date").isNotNull())
    out = dated.groupBy(iso_day_of_week("sale_date").alias("iso_day_of_week")).agg(
        _long(F.count(F.lit(1))).alias("sales"),
        _long(F.sum("sale_quantity")).alias("units_sold"),
        _money(F.sum("sale_total_price")).alias("revenue"),
    )
    return out.select(
        "iso_day_of_week",
        F.col("iso_day_of_week").isin(6, 7).alias("is_weekend"),
        "sales",
        "units_sold",
        "revenue",
        div_half_up(F.col("revenue"), F.col("sales"), 2, numerator_scale=2).alias("average_ticket"),
    )


def pet_affinity(typed: DataFrame) -> DataFrame:
    """Buyers' pet type against the animal group bought, with each pet type's share of units."""
    cells = typed.groupBy("customer_pet_type", "pet_category").agg(
        _long(F.count(F.lit(1))).alias("sales"),
        _long(F.sum(F.coalesce(F.col("sale_quantity"), F.lit(0)).cast("long"))).alias("units_sold"),
    )
    total = F.sum("units_sold").over(Window.partitionBy("customer_pet_type"))
    share = F.when(total != 0, F.col("units_sold").cast("double") / total.cast("double"))
    return cells.withColumn("unit_share", share)


def product_price_history(typed: DataFrame) -> DataFrame:
    """Each distinct unit price of a source product id, when it was seen and its rank from the lowest."""
    rows = typed.where(F.col("sale_product_id").isNotNull() & F.col("product_price").isNotNull())
    prices = rows.groupBy("sale_product_id", "product_price").agg(
        F.min("sale_date").alias("first_seen"),
        F.max("sale_date").alias("last_seen"),
        _long(F.count(F.lit(1))).alias("sales"),
    )
    w = Window.partitionBy("sale_product_id").orderBy("product_price")
    return prices.withColumn("price_rank", F.row_number().over(w).cast("int"))


def store_daily_sales(typed: DataFrame) -> DataFrame:
    """Daily sales per store email with distinct customers, in two aggregation steps."""
    rows = typed.where(F.col("sale_date").isNotNull())
    per_customer = rows.groupBy("sale_date", "store_email", "customer_email").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("sale_quantity").cast("long")).alias("units"),
        F.sum("sale_total_price").alias("rev"),
    )
    return per_customer.groupBy("sale_date", "store_email").agg(
        _long(F.sum("n")).alias("sales"),
        _long(F.sum("units")).alias("units_sold"),
        _money(F.sum("rev")).alias("revenue"),
        _long(F.count("customer_email")).alias("customers"),
    )


def latest_product_stock(typed: DataFrame) -> DataFrame:
    """The stock level of the newest sale record per source product id.

    The winning row is the maximum of a struct of the ordering keys (NULL
    sorts lowest), so the choice is an aggregate with map-side combine and a
    hot product never gathers its rows in one task. Negating the quantity
    makes the smallest one win the last tie.
    """
    rows = typed.where(F.col("sale_product_id").isNotNull() & F.col("product_quantity").isNotNull())
    order = F.struct(
        F.col("sale_date").alias("d"),
        F.col("landed_at").alias("l"),
        F.col("source_file").alias("f"),
        parse_int(F.col("id")).alias("i"),
        (-F.col("product_quantity").cast("long")).alias("q"),
    )
    best = rows.groupBy("sale_product_id").agg(F.max(order).alias("best"), _long(F.count(F.lit(1))).alias("observations"))
    return best.select(
        "sale_product_id",
        (-F.col("best.q")).cast("int").alias("stock_quantity"),
        F.col("best.d").alias("observed_on"),
        "observations",
    )


def rating_units_regression(mart_quality: DataFrame) -> DataFrame:
    """Least-squares line units_sold = intercept + slope * average_rating over product groups."""
    pts = mart_quality.where(F.col("average_rating").isNotNull() & F.col("units_sold").isNotNull()).select(
        F.col("average_rating").alias("x"), F.col("units_sold").cast("double").alias("y")
    )
    stats = pts.agg(
        _long(F.count(F.lit(1))).alias("n"),
        F.covar_samp("x", "y").alias("sxy"),
        F.var_samp("x").alias("sxx"),
        F.var_samp("y").alias("syy"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.min("x").alias("lo"),
        F.max("x").alias("hi"),
    )
    defined = (F.col("n") >= 2) & (F.col("lo") < F.col("hi"))
    slope = F.try_divide(F.col("sxy"), F.col("sxx"))
    r2 = F.try_divide(F.col("sxy") * F.col("sxy"), F.col("sxx") * F.col("syy"))
    return stats.select(
        "n",
        F.when(defined, slope).alias("slope"),
        F.when(defined, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(defined, r2).alias("r_squared"),
    )


def approx_distinct_customers(typed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customer emails per store country (1% standard error)."""
    return typed.groupBy("store_country").agg(
        _long(F.approx_count_distinct("customer_email", rsd)).alias("customers_estimate")
    )


def approx_ticket_quantiles(typed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of line amounts per category; each is an observed amount."""
    rows = typed.where(F.col("sale_total_price").isNotNull())
    q = F.percentile_approx("sale_total_price", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("product_category").agg(_long(F.count(F.lit(1))).alias("lines"), q.alias("q"))
    return out.select(
        "product_category", "lines", *[_money(F.col("q")[i]).alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )


def store_month_growth(typed: DataFrame) -> DataFrame:
    """Monthly revenue per store (name, city, country as in the store mart) with change from its previous month present.

    The window runs over one row per store and month, bounded by the calendar per store.
    """
    keys = [
        F.coalesce("store_name", F.lit(UNKNOWN)).alias("store_name"),
        F.coalesce("store_city", F.lit(UNKNOWN)).alias("city"),
        F.coalesce("store_country", F.lit(UNKNOWN)).alias("country"),
    ]
    monthly = (
        typed.where(F.col("sale_date").isNotNull())
        .groupBy(*keys, month_start("sale_date").alias("month"))
        .agg(_long(F.count(F.lit(1))).alias("sales"), _money(F.sum("sale_total_price")).alias("revenue"))
    )
    w = Window.partitionBy("store_name", "city", "country").orderBy("month")
    with_prev = monthly.withColumn("previous_revenue", F.lag("revenue").over(w))
    return with_prev.withColumn("revenue_change_pct", pct_change("revenue", "previous_revenue"))


def supplier_category_mix(typed: DataFrame) -> DataFrame:
    """Revenue per supplier country and product category, with the category's share of the country's revenue."""
    cells = typed.groupBy(
        F.coalesce("supplier_country", F.lit(UNKNOWN)).alias("supplier_country"), "product_category"
    ).agg(_long(F.count(F.lit(1))).alias("sales"), _money(F.sum("sale_total_price")).alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy("supplier_country"))
    share = F.when(total != 0, F.col("revenue").cast("double") / total.cast("double"))
    return cells.withColumn("revenue_share", share)
