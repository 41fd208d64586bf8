"""Round trips and side effects of the writing jobs: JSON lines, batched publishing, JDBC and the full run."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from petstar.plans import etl, marts, quality
from petstar.schema import EXTRACT_FIELDS, MART_NAMES
from petstar.sinks.builds import published_builds
from petstar.sinks.json_lines import json_lines, publish_json, write_json_batches
from petstar.sources import csv_extracts
from petstar.sources.tables import sale_rows


def _back(value, dtype: str):
    if value is None:
        return None
    if dtype.startswith("decimal"):
        return Decimal(value)
    if dtype == "date":
        return dt.date.fromisoformat(value)
    return value


def test_json_lines_read_back_to_the_mart_rows(spark, odd):
    built = marts.all_marts(spark, odd)
    for name in MART_NAMES:
        df = built[name]
        types = dict(df.dtypes)
        rows = df.collect()
        lines = [r[0] for r in df.select(json_lines(df)).collect()]
        assert len(lines) == len(rows)
        decoded = []
        for line in lines:
            obj = json.loads(line)
            assert list(obj) == df.columns
            decoded.append(tuple(_back(obj[c], types[c]) for c in df.columns))
        assert sorted(map(repr, decoded)) == sorted(repr(tuple(r)) for r in rows)


def test_json_encodes_nulls_decimals_and_non_finite_doubles(spark):
    df = spark.createDataFrame(
        [(None, Decimal("1.50"), float("nan"), dt.date(2021, 1, 2), "Ünïcode"), ("x", None, 2.5, None, None)],
        "a string, b decimal(18,2), c double, d date, e string",
    )
    got = [r[0] for r in df.select(json_lines(df)).collect()]
    assert got[0] == '{"a":null,"b":"1.50","c":null,"d":"2021-01-02","e":"Ünïcode"}'
    assert got[1] == '{"a":"x","b":null,"c":2.5,"d":null,"e":null}'


def test_files_of_json_lines_hold_every_row_in_bounded_batches(spark, sf_mid):
    root = tempfile.mkdtemp(prefix="store-")
    built = marts.all_marts(spark, sf_mid)
    tables = built | {"empty": built["mart_time"].where(F.lit(False))}
    sent = {r[0]: r[1] for r in write_json_batches(tables, root, batch_size=100).collect()}
    assert sent == {name: df.count() for name, df in tables.items()}
    for name, df in tables.items():
        stored = spark.read.text(f"{root}/{name}").select("value", F.col("_metadata.file_path").alias("file"))
        assert all(r["count"] <= 100 for r in stored.groupBy("file").count().collect())
        assert sorted(r["value"] for r in stored.collect()) == sorted(r[0] for r in df.select(json_lines(df)).collect())


def test_other_stores_get_every_row_in_batches_and_are_emptied_first(spark, sf_small):
    root = Path(tempfile.mkdtemp(prefix="store-"))

    class Store:
        def reset(self, table):
            (root / f"{table}.log").write_text("")

        def send(self, table, batch_id, lines):
            assert lines.endswith("\n") and lines.count("\n") <= 100
            with open(root / f"{table}.log", "a", encoding="utf-8") as log:
                log.write(lines)

    mart = marts.mart_products(spark, sf_small).coalesce(1)
    tables = {"products": mart, "empty": mart.where(F.lit(False))}
    for _ in range(2):
        sent = {r[0]: r[1] for r in publish_json(tables, Store(), batch_size=100).collect()}
    assert sent == {"products": mart.count(), "empty": 0}
    lines = (root / "products.log").read_text(encoding="utf-8").splitlines()
    assert sorted(lines) == sorted(r[0] for r in mart.select(json_lines(mart)).collect())
    assert (root / "empty.log").read_text() == ""


def test_quarantine_and_clean_rows_are_stored_apart(spark, odd):
    target = f"{tempfile.mkdtemp(prefix='quarantine-')}/split"
    bad = quality.quarantine_bad_rows(spark, odd, target).count()
    clean = spark.read.parquet(f"{target}/outcome=clean")
    assert bad > 0 and bad + clean.count() == sale_rows(spark, odd).count()
    assert clean.where("reasons <> '' OR source_row IS NULL").count() == 0
    assert spark.read.parquet(f"{target}/outcome=quarantined").where("reasons = ''").count() == 0


def test_long_fields_land_and_the_session_stays_as_it_was(spark):
    names = [*EXTRACT_FIELDS]
    long = "x" * 1_000_000
    body = ",".join(["", *names]) + "\n" + ",".join(["", *(["7"] * (len(names) - 1)), long]) + "\n\n,8\n"
    files = spark.createDataFrame([("made-up.csv", body), ("short.csv", "id\n1\n")], "file_name string, body string")
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    rows = {r["source_row"]: r[names[-1]] for r in csv_extracts.land_records(files).collect()}
    assert rows == {"7": long, "8": None}
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before


def test_records_end_at_line_feeds_only(spark):
    head = ",".join(EXTRACT_FIELDS)
    rest = "," * (len(EXTRACT_FIELDS) - 2)
    body = f'{head}\r\n1,a\rb{rest}\r\n2,"c\r\nd\re"{rest}\n3,f\r{rest}\r\n'  # made up for the test
    files = spark.createDataFrame([("made-up.csv", body)], "file_name string, body string")
    first, second = EXTRACT_FIELDS[:2]
    rows = {r[first]: r[second] for r in csv_extracts.land_records(files).collect()}
    assert rows == {"1": "a\rb", "2": "c\r\nd\re", "3": "f\r"}


def test_full_run_is_repeatable(spark, sf_mid):
    root = tempfile.mkdtemp(prefix="etl-")
    first = etl.run_full_etl(spark, sf_mid, root, "full_run").collect()
    shown = published_builds(spark, root)
    assert etl.run_full_etl(spark, sf_mid, root, "full_run").collect() == first
    assert set(shown.values()).isdisjoint(published_builds(spark, root).values())
    row = first[0]
    assert row["raw_rows"] == row["fact_rows"] == spark.table("full_run.fact_sales").count() > 0 and row["mart_count"] == 6
