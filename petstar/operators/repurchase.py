"""How likely each customer is to buy again soon, learned from how customers behaved before.

The time before the cutoff is cut into periods as long as the horizon. At the
start of each earlier period stood customers with a history, and whether they
bought in that period is known. A logistic regression learns from all of these:
how many sales a customer had, in how many periods, and how many periods ago the
last one was. Each period has a level of its own in the model, so that a slow
season, or one with deliveries missing, says nothing about its customers. Customers
alike in all of this are counted together first, so the model is fitted on a small
table of counts, however many customers there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CUTOFF = dt.date(2024, 1, 1)
HORIZON_DAYS = 180
#: Periods before the cutoff that are told apart; all older sales count for the last one.
PERIODS = 12
FEATURES = ("sales", "active", "quiet")
#: What is assumed before any history is seen, with the weight of four customers: frequent buyers come back.
PRIOR = [(0.0, 0.0, 1, -1, 0.0, 2.0), (5.0, 2.0, 0, -1, 1.0, 2.0)]


def customer_periods(typed: DataFrame, cutoff: dt.date, horizon_days: int) -> DataFrame:
    """(customer_email, past_sales, bought_again, periods): sales in each period before the cutoff, newest first."""
    ago = F.datediff(F.lit(cutoff), "sale_date")  # 1 on the day before the cutoff
    period = F.least(F.floor((ago - 1) / horizon_days), F.lit(PERIODS - 1))
    dated = typed.where((F.col("customer_email") != "") & (ago > -horizon_days))
    counted = dated.groupBy("customer_email").agg(
        F.count_if(ago > 0).alias("past_sales"),
        (F.count_if(ago <= 0) > 0).alias("bought_again"),
        F.array(*[F.count_if((ago > 0) & (period == i)) for i in range(PERIODS)]).alias("periods"),
    )
    return counted.where("past_sales > 0")


def _features(past: Column) -> list[Column]:
    """Of sales per period, newest first: log of all sales, log of the periods that have some, periods since the last."""
    total = F.aggregate(past, F.lit(0).cast("long"), lambda a, b: a + b)
    active = F.size(F.filter(past, lambda n: n > 0))
    quiet = F.array_position(F.transform(past, lambda n: n > 0), F.lit(True)) - 1
    return [F.log2(total.cast("double")).alias("sales"), F.log2(active.cast("double")).alias("active"), quiet.cast("int").alias("quiet")]


def _examples(customers: DataFrame) -> DataFrame:
    """Counts of customers alike at the start of an earlier period, by period and whether they bought in it (label)."""
    moments = F.array(
        *[
            F.struct(
                F.slice("periods", i + 2, PERIODS).alias("past"),
                F.lit(i).alias("period"),
                (F.col("periods")[i] > 0).cast("double").alias("label"),
            )
            for i in range(PERIODS - 1)
        ]
    )
    known = customers.select(F.explode(moments).alias("m")).where(F.exists("m.past", lambda n: n > 0))
    found = known.select(*_features(F.col("m.past")), "m.period", "m.label")
    # Quarter steps of the logarithm bound the number of groups.
    return found.groupBy((F.round(F.col("sales") * 4) / 4).alias("sales"), "active", "quiet", "period", "label").agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )


def repurchase_scores(typed: DataFrame, cutoff: dt.date = CUTOFF, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """(customer_email, past_sales, bought_again, score) for each email with a sale before ``cutoff``.

    ``bought_again`` tells whether it has a sale in the ``horizon_days`` from the cutoff on. ``score``, from 0 to 1, is
    learned and computed from sales before the cutoff only. Sales without a date or an email are left out.
    """
    customers = customer_periods(typed, cutoff, horizon_days)
    examples = _examples(customers)
    prior = typed.sparkSession.createDataFrame(PRIOR, "sales double, active double, quiet int, period int, label double, weight double")
    # One sorted partition: the same counts give the same model to the last digit.
    rows = examples.union(prior).coalesce(1).sortWithinPartitions(*examples.columns)
    levels = [f"level_{i}" for i in range(PERIODS - 1)]
    rows = rows.select("*", *[(F.col("period") == i).cast("double").alias(name) for i, name in enumerate(levels)])
    assembled = VectorAssembler(inputCols=[*FEATURES, *levels], outputCol="features").transform(rows)
    model = LogisticRegression(weightCol="weight", regParam=1e-4).fit(assembled)
    scored = customers.select("customer_email", "past_sales", "bought_again", *_features(F.col("periods")))
    weights = model.coefficients.toArray()
    logit = F.lit(float(model.intercept + weights[len(FEATURES) :].mean()))  # a period of average level
    for name, weight in zip(FEATURES, weights):
        logit += F.col(name) * float(weight)
    return scored.select("customer_email", "past_sales", "bought_again", (1 / (1 + F.exp(-logit))).alias("score"))
