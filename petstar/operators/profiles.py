"""Customer profiles from snapshots: the latest profile per email and its type-2 history.

The winning record of a group is chosen by aggregation, never by a window
over the group's rows: first the smallest attribute tuple per distinct
ordering key (ties broken NULL first), then the maximum ordering key per
email. Both steps combine map-side, so an email that appears on a third of
all rows is still reduced inside every task.

Both tables come from states, which also merge: the states of all files are
those of each file put together, in any order and however often.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petstar.functions.parse import parse_int

# Profile attributes: the customer fields other than the email, in extract order.
PROFILE_FIELDS: tuple[tuple[str, str], ...] = (
    ("first_name", "customer_first_name"),
    ("last_name", "customer_last_name"),
    ("age", "customer_age"),
    ("country", "customer_country"),
    ("postal_code", "customer_postal_code"),
    ("pet_type", "customer_pet_type"),
    ("pet_name", "customer_pet_name"),
    ("pet_breed", "customer_pet_breed"),
)


def _attrs() -> Column:
    return F.struct(*[F.col(src).alias(name) for name, src in PROFILE_FIELDS])


def _with_email(typed: DataFrame) -> DataFrame:
    e = F.col("customer_email")
    return typed.where(e.isNotNull() & (e != F.lit("")))


def _choose(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Per ``group``: the greatest ``order`` key (NULL lowest), ties to the smallest attribute tuple."""
    per_key = rows.groupBy(*group, *order).agg(F.min("attrs").alias("attrs"))
    best = per_key.groupBy(*group).agg(F.max(F.struct(*order, "attrs")).alias("best"))
    return best.select(*group, *[F.col(f"best.{o}").alias(o) for o in order], F.col("best.attrs").alias("attrs"))


def _prepared(typed: DataFrame) -> DataFrame:
    return _with_email(typed).select(
        "customer_email", "landed_at", "sale_date", "source_file", parse_int(F.col("id")).alias("id_int"), _attrs().alias("attrs")
    )


ORDER = ["landed_at", "sale_date", "source_file", "id_int"]


def profile_states(typed: DataFrame) -> DataFrame:
    """One row per email and distinct attribute tuple, with the place of its latest record."""
    return merge_profile_states(_prepared(typed))


def merge_profile_states(states: DataFrame) -> DataFrame:
    """One state for each email and attribute tuple of ``states``, its latest."""
    latest = states.groupBy("customer_email", "attrs").agg(F.max(F.struct(*ORDER)).alias("latest"))
    return latest.select("customer_email", "attrs", "latest.*")


def latest_profiles(states: DataFrame) -> DataFrame:
    """One row per email with the attributes of its latest record, ``updated_at`` and distinct ``versions``."""
    latest = _choose(states, ["customer_email"], ORDER)
    versions = states.groupBy("customer_email").agg(F.count(F.lit(1)).alias("versions"))
    return latest.join(versions, "customer_email").select(
        "customer_email", *[F.col(f"attrs.{n}").alias(n) for n, _ in PROFILE_FIELDS],
        F.col("landed_at").alias("updated_at"), "versions",
    )


def file_states(typed: DataFrame) -> DataFrame:
    """Per (email, file): the attribute tuple its latest record in that file carries."""
    return merge_file_states(_prepared(typed))


def merge_file_states(states: DataFrame) -> DataFrame:
    """One state for each email and file of ``states``, its latest."""
    return _choose(states, ["customer_email", "source_file"], ["landed_at", "sale_date", "id_int"])


def history(states: DataFrame) -> DataFrame:
    """Type-2 history per email: a new version whenever a later file's state differs from the one before.

    The window runs over one row per (email, file), so its partitions grow
    with the number of deliveries, not with the number of sales.
    """
    states = states.select("customer_email", "source_file", "landed_at", "attrs")
    by_file = Window.partitionBy("customer_email").orderBy("landed_at", "source_file")
    prev = F.lag("attrs").over(by_file)
    starts = states.withColumn("starts", prev.isNull() | ~F.col("attrs").eqNullSafe(prev)).where("starts")
    by_version = Window.partitionBy("customer_email").orderBy("landed_at", "source_file")
    versions = starts.select(
        "customer_email",
        "attrs",
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(by_version).alias("valid_to"),
    )
    return versions.select(
        "customer_email",
        *[F.col(f"attrs.{n}").alias(n) for n, _ in PROFILE_FIELDS],
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
