"""Identity resolution: customer snapshots into real customers, product ids into product identities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petstar.operators.graph import member_components
from petstar.operators.ranking import global_rank
from petstar.operators.star import entity_key
from petstar.schema import DIM_CUSTOMER
from petstar.session import checkpoint_dir


def _digest_text(c: str) -> Column:
    return F.lower(F.hex(c))


def customer_entity_resolution(typed: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Each customer snapshot's entity: the smallest snapshot key linked to it by email or source id.

    Snapshots link through two kinds of hub: their lower-cased email (NULL and
    empty link nothing) and every source customer id they were sold under.
    Snapshots are numbered first: the rounds that find the components send members
    around many times, and a number is an eighth as long as a digest's text.
    """
    checkpoint_dir(typed.sparkSession)
    # A key has several emails only where the encodings of two snapshots collide.
    keys = dim_customer.groupBy(F.unhex("customer_key").alias("key")).agg(F.collect_set(F.lower("email")).alias("emails"))
    # The checkpoint keeps each snapshot's number as it is.
    numbered = keys.withColumn("member", F.monotonically_increasing_id()).checkpoint(eager=True)
    by_email = numbered.select("member", F.explode("emails").alias("email")).where(F.col("email") != "")
    by_id = typed.where(F.col("sale_customer_id").isNotNull()).select(F.unhex(entity_key(DIM_CUSTOMER)).alias("key"), "sale_customer_id")
    by_id = by_id.distinct().join(numbered.select("key", "member"), "key")
    links = by_email.select("member", F.concat(F.lit("e:"), "email").alias("hub")).unionByName(
        by_id.select("member", F.concat(F.lit("i:"), F.col("sale_customer_id").cast("string")).alias("hub"))
    )
    labels = member_components(numbered.select("member"), links).join(numbered.select("member", "key"), "member")
    entities = labels.groupBy("label").agg(F.min("key").alias("entity"), F.count(F.lit(1)).cast("long").alias("entity_size"))
    return labels.join(entities, "label").select(
        _digest_text("key").alias("customer_key"), _digest_text("entity").alias("entity_key"), "entity_size"
    )


def customer_lifetime_value(typed: DataFrame, resolution: DataFrame) -> DataFrame:
    """Spend per resolved customer entity instead of per raw email, with its first and last sale.

    ``resolution`` is the output of :func:`customer_entity_resolution`. Sales
    are first collapsed to one row per customer snapshot (and its lower-cased
    email), so the join to the resolution is between two tables of dimension
    size and a customer with a huge number of sales is combined map-side. The
    entity's distinct emails are counted in a second aggregation step per
    (entity, email). ``revenue_rank`` numbers entities by revenue, highest
    first (NULL revenue last), ties broken by entity key.
    """
    email = F.lower(F.col("customer_email"))
    per_snapshot = typed.groupBy(
        F.unhex(entity_key(DIM_CUSTOMER)).alias("customer_key"), F.when(email != F.lit(""), email).alias("email")
    ).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum(F.col("sale_quantity").cast("long")).alias("units"),
        F.sum("sale_total_price").alias("spent"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
    )
    resolved = resolution.select(*[F.unhex(key).alias(key) for key in ("customer_key", "entity_key")], "entity_size")
    entities = per_snapshot.join(resolved, "customer_key")
    per_email = entities.groupBy("entity_key", "entity_size", "email").agg(
        F.sum("sales").alias("sales"),
        F.sum("units").alias("units"),
        F.sum("spent").alias("spent"),
        F.min("first_sale").alias("first_sale"),
        F.max("last_sale").alias("last_sale"),
    )
    per_entity = per_email.groupBy("entity_key", "entity_size").agg(
        F.count("email").cast("long").alias("emails"),
        F.sum("sales").cast("long").alias("sales"),
        F.sum("units").cast("long").alias("units_sold"),
        F.sum("spent").cast("decimal(18,2)").alias("revenue"),
        F.min("first_sale").alias("first_sale"),
        F.max("last_sale").alias("last_sale"),
    )
    out = per_entity.select(
        _digest_text("entity_key").alias("entity_key"),
        F.col("entity_size").alias("snapshots"),
        "emails",
        "sales",
        "units_sold",
        "revenue",
        "first_sale",
        "last_sale",
        F.datediff("last_sale", "first_sale").cast("int").alias("lifetime_days"),
    )
    return global_rank(out, [F.col("revenue").desc_nulls_last(), F.col("entity_key")], "revenue_rank")


def product_identity_components(typed: DataFrame) -> DataFrame:
    """Source product ids tied together by the product groups (name, category) they were sold as."""
    rows = typed.where(F.col("sale_product_id").isNotNull() & F.col("product_name").isNotNull())
    edges = rows.select(
        F.col("sale_product_id").alias("member"),
        F.to_json(F.array("product_name", "product_category")).alias("hub"),
    ).distinct()
    labels = member_components(edges.select("member"), edges)
    ids = labels.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("ids"))
    groups = (
        edges.join(labels, "member").select("label", "hub").distinct()
        .groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("groups"))
    )
    return labels.join(ids, "label").join(groups, "label").select(
        F.col("member").alias("sale_product_id"), F.col("label").cast("int").alias("component_id"), "ids", "groups"
    )
