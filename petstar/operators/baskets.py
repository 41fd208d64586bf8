"""Products bought together: association rules over the baskets of till receipts."""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petstar.functions.parse import trim_spaces
from petstar.session import checkpoint_dir

MIN_SUPPORT = "0.005"
RULE_COLUMNS = "antecedent string, consequent string, baskets bigint, confidence double, lift double"


def basket_items(lines: DataFrame) -> DataFrame:
    """(basket_id, items): the distinct products of each purchase, each as 'category / name'.

    Lines without a name or category are left out, and with them baskets that have no other.
    """
    name, category = trim_spaces(F.col("product_name")), trim_spaces(F.col("product_category"))
    named = lines.where((name != "") & (category != "")).select("basket_id", F.concat(category, F.lit(" / "), name).alias("item"))
    return named.groupBy("basket_id").agg(F.collect_set("item").alias("items"))


def basket_rules(lines: DataFrame, min_support: str = MIN_SUPPORT) -> DataFrame:
    """One row per set of products that at least a share ``min_support`` of all baskets hold, and choice of one of them.

    antecedent has the others, in order and joined by ' + '. baskets hold all of
    the set; confidence is their share of those with the antecedent; lift
    compares that with the chosen product's share of all baskets. Frequent sets
    are grown in parallel from compressed trees of baskets, so a product that is
    in most of them adds no rows to any task. ``min_support`` is a decimal
    number as text, and exact.
    """
    spark = lines.sparkSession
    checkpoint_dir(spark)
    baskets = basket_items(lines).checkpoint()
    total = baskets.count()
    if not total:
        return spark.createDataFrame([], RULE_COLUMNS)
    least = max(1, int((Decimal(min_support) * total).to_integral_value(ROUND_CEILING)))
    # Half a basket less: the count that this share stands for rounds up to ``least`` whatever the floating point does.
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total, minConfidence=0.0).fit(baskets)
    joined: Column = F.array_join(F.array_sort("antecedent"), " + ")
    return model.associationRules.select(
        joined.alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * total).cast("long").alias("baskets"),
        "confidence",
        "lift",
    )
