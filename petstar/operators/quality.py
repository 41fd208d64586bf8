"""Source-quality jobs over the raw sales rows: field profiles, repeated records,
redelivered files, late rows, quarantine of unparseable rows, and delivery notices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petstar.functions.calendar import month_start
from petstar.functions.keys import record_text
from petstar.functions.parse import trim_spaces
from petstar.operators.cleaning import typed_field
from petstar.schema import EXTRACT_FIELDS, field_kind


def column_quality_profile(raw: DataFrame) -> DataFrame:
    """Per extract field: rows, NULL, blank, padded, unparseable and distinct value counts.

    The 50 fields are unpivoted into (column_name, value) pairs and reduced to
    one row per distinct pair with map-side partial aggregation; the counts
    are then read off those pairs. Every flag is a function of the value, so
    one shuffle of distinct values serves all six measures.
    """
    pairs = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(name).alias("value"),
                (typed_field(name).isNull() if field_kind(name) != "text" else F.lit(False)).alias("unparsed"),
            )
            for name in EXTRACT_FIELDS
        ]
    )
    per_value = (
        raw.select(F.inline(pairs))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.max("unparsed").alias("unparsed"))
    )
    v = F.col("value")
    blank = v.isNotNull() & (trim_spaces(v) == F.lit(""))
    padded = v.isNotNull() & (trim_spaces(v) != v)
    n = F.col("n")
    out = per_value.groupBy("column_name").agg(
        F.sum(n).alias("rows"),
        F.sum(F.when(v.isNull(), n).otherwise(0)).alias("null_rows"),
        F.sum(F.when(blank, n).otherwise(0)).alias("blank_rows"),
        F.sum(F.when(padded, n).otherwise(0)).alias("padded_rows"),
        F.sum(F.when(v.isNotNull() & ~blank & F.col("unparsed"), n).otherwise(0)).alias("unparseable_rows"),
        F.count(v).alias("distinct_values"),
    )
    return out.select("column_name", *[F.col(c).cast("long").alias(c) for c in out.columns[1:]])


def record_fields() -> list[Column]:
    return [F.col(n) for n in EXTRACT_FIELDS]


def duplicate_records(raw: DataFrame) -> DataFrame:
    """Record ids repeated within a file: copies, whether all copies are equal, distinct versions.

    Records are compared by the SHA-256 of an injective encoding of their 50
    fields, so the shuffle carries a 64-character digest instead of the record.
    """
    digested = raw.where(F.col("id").isNotNull()).select(
        "source_file", "id", F.sha2(record_text(*record_fields()), 256).alias("digest")
    )
    versions = digested.groupBy("source_file", "id", "digest").agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy("source_file", "id").agg(
        F.sum("n").cast("long").alias("copies"), F.count(F.lit(1)).cast("long").alias("distinct_versions")
    )
    return per_id.where(F.col("copies") > 1).select(
        "source_file", "id", "copies", (F.col("distinct_versions") == 1).alias("identical"), "distinct_versions"
    )


def file_fingerprints(raw: DataFrame) -> DataFrame:
    """Per file: landed_at, row count and an order-free fingerprint of its multiset of records.

    The fingerprint is the pair of exact sums of two independent 64-bit hashes
    of the records; equal multisets give equal fingerprints, and unequal ones
    collide with negligible probability.
    """
    # The hash passes over NULLs, so each field is followed by whether it is one.
    fields = [part for c in record_fields() for part in (c, c.isNull())]
    hashed = raw.select(
        "source_file",
        "landed_at",
        F.xxhash64(*fields).cast("decimal(20,0)").alias("h1"),
        F.xxhash64(F.lit("petstar"), *fields).cast("decimal(20,0)").alias("h2"),
    )
    return hashed.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).cast("long").alias("records"),
        F.sum("h1").alias("h1"),
        F.sum("h2").alias("h2"),
    )


def redelivered_files(raw: DataFrame) -> DataFrame:
    """Files whose records equal an earlier file's, with that original (earliest landed, then smallest name)."""
    # One row per file, and each record is read once.
    same = Window.partitionBy("records", "h1", "h2")
    first = F.min(F.struct("landed_at", "source_file")).over(same)["source_file"]
    return (
        file_fingerprints(raw)
        .select("source_file", first.alias("original_file"), "landed_at", "records")
        .where(F.col("source_file") != F.col("original_file"))
    )


def late_rows_by_file(typed: DataFrame, lag_days: int = 30) -> DataFrame:
    """Per file: rows, dated rows, rows dated more than ``lag_days`` before the landing day, the largest lag."""
    lag = F.datediff(F.to_date("landed_at"), F.col("sale_date"))
    return typed.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count("sale_date").cast("long").alias("dated_rows"),
        F.count_if(lag > F.lit(lag_days)).cast("long").alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def late_row_impact(typed: DataFrame, grace_days: int = 3) -> DataFrame:
    """Per sale month: how much of its revenue arrived after the month was closed.

    A month closes ``grace_days`` days after its last day. A row of that month
    in a file landed (UTC calendar date of ``landed_at``) after the close
    changes figures that were already reported, so its revenue sizes the
    restatement. Rows without a sale date belong to no month and are left out.
    Lateness is decided per row; files are counted once per month in a first
    aggregation by (month, file), so a large month is combined map-side.
    """
    month = month_start("sale_date")
    close = F.date_add(F.last_day("sale_date"), grace_days)
    late = F.to_date("landed_at") > close
    price = F.col("sale_total_price")
    per_file = (
        typed.where(F.col("sale_date").isNotNull())
        .groupBy(month.alias("sale_month"), "source_file")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(price).alias("revenue"),
            F.count_if(late).alias("late_rows"),
            F.sum(F.when(late, price)).alias("late_revenue"),
            F.max("landed_at").alias("landed_at"),
        )
    )
    per_month = per_file.groupBy("sale_month").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
        F.sum("late_rows").cast("long").alias("late_rows"),
        F.coalesce(F.sum("late_revenue"), F.lit(0)).cast("decimal(18,2)").alias("late_revenue"),
        F.count_if(F.col("late_rows") > 0).cast("long").alias("late_files"),
        F.max("landed_at").alias("last_landed_at"),
    )
    share = F.when(
        F.col("revenue") != 0, F.col("late_revenue").cast("double") / F.col("revenue").cast("double")
    )
    return per_month.select(
        "sale_month", "rows", "revenue", "late_rows", "late_revenue", "late_files",
        share.alias("late_revenue_share"), "last_landed_at",
    )


def reason_codes(raw_typed: DataFrame) -> Column:
    """Sorted reason codes of one row: 'bad_<field>' for unparseable typed fields, 'missing_id'."""
    codes = []
    for name in EXTRACT_FIELDS:
        if field_kind(name) == "text":
            continue
        raw_v = F.col(f"__raw_{name}")
        bad = raw_v.isNotNull() & (trim_spaces(raw_v) != F.lit("")) & F.col(name).isNull()
        codes.append(F.when(bad, F.lit(f"bad_{name}")))
    raw_id = F.col("__raw_id")
    codes.append(F.when(raw_id.isNull() | (trim_spaces(raw_id) == F.lit("")), F.lit("missing_id")))
    return F.array_sort(F.array_compact(F.array(*codes)))


def with_reasons(raw: DataFrame) -> DataFrame:
    """Typed rows with their raw numeric and date text kept, and a ``reasons`` array."""
    checked = [n for n in EXTRACT_FIELDS if field_kind(n) != "text"] + ["id"]
    typed = raw.select(
        *[typed_field(n).alias(n) for n in EXTRACT_FIELDS],
        F.col("source_file"),
        F.col("id").alias("source_row"),
        *[F.col(n).alias(f"__raw_{n}") for n in checked],
        *[F.col(c) for c in raw.columns if c not in EXTRACT_FIELDS and c not in ("source_file", "source_row")],
    )
    return typed.withColumn("__reasons", reason_codes(typed)).drop(*[f"__raw_{n}" for n in checked])


def with_outcome(raw: DataFrame) -> DataFrame:
    """Typed rows with their ``reasons`` for quarantine, joined by commas, and an ``outcome``: clean or quarantined."""
    marked = with_reasons(raw)
    return marked.select(
        "*",
        F.array_join("__reasons", ",").alias("reasons"),
        F.when(F.size("__reasons") == 0, "clean").otherwise("quarantined").alias("outcome"),
    ).drop("__reasons")


def reconcile_file_manifest(manifest: DataFrame, raw: DataFrame) -> DataFrame:
    """Notices against received files: counts, latest declared rows, loaded rows and a status."""
    notices = manifest.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("long").alias("notices"),
        F.max_by("declared_rows", F.struct("landed_at", "notice_id")).cast("long").alias("declared_rows"),
    )
    loaded = raw.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).cast("long").alias("loaded_rows"))
    both = notices.join(loaded, "file_name", "full_outer")
    n = F.coalesce(F.col("notices"), F.lit(0).cast("long"))
    rows = F.coalesce(F.col("loaded_rows"), F.lit(0).cast("long"))
    status = (
        F.when((n > 0) & (rows == 0), "missing")
        .when(n == 0, "unannounced")
        .when(F.col("declared_rows") == rows, "ok")
        .otherwise("mismatch")
    )
    return both.select("file_name", n.alias("notices"), "declared_rows", rows.alias("loaded_rows"), status.alias("status"))


def email_variants(raw: DataFrame) -> DataFrame:
    """Normalised emails (outer white space removed, lower case) written in two or more raw ways."""
    norm = F.lower(F.regexp_replace(F.col("customer_email"), r"^\s+|\s+$", ""))
    rows = raw.select(
        norm.alias("norm_email"), "customer_email", trim_spaces("customer_country").alias("country")
    ).where(F.col("norm_email").isNotNull() & (F.col("norm_email") != ""))
    per_spelling = rows.groupBy("norm_email", "customer_email").agg(F.count(F.lit(1)).alias("n"))
    spellings = per_spelling.groupBy("norm_email").agg(
        F.count(F.lit(1)).cast("long").alias("spellings"), F.sum("n").cast("long").alias("rows")
    )
    countries = (
        rows.where(F.col("country").isNotNull()).select("norm_email", "country").distinct()
        .groupBy("norm_email").agg(F.count(F.lit(1)).cast("long").alias("countries"))
    )
    out = spellings.where(F.col("spellings") >= 2).join(countries, "norm_email", "left")
    return out.select("norm_email", "spellings", "rows", F.coalesce("countries", F.lit(0).cast("long")).alias("countries"))
