"""Files delivered again under another name, on made-up records."""

from __future__ import annotations

import datetime as dt

from petstar.operators import quality
from petstar.schema import EXTRACT_FIELDS


def _records(spark, files):
    """Rows of (file name, landing day, records), each record with an id and a customer's first and last name."""
    schema = ", ".join(f"{c} string" for c in EXTRACT_FIELDS) + ", source_file string, landed_at timestamp_ntz"
    blank = (None,) * (len(EXTRACT_FIELDS) - 3)
    return spark.createDataFrame([(*r, *blank, name, dt.datetime(2024, 1, day)) for name, day, records in files for r in records], schema)


def test_copies_name_the_file_that_landed_first(spark):
    ann, bo = ("1", "Ann", None), ("2", "Bo", "")
    raw = _records(
        spark,
        [
            ("copy.csv", 3, [bo, ann]),
            ("again.csv", 4, [ann, bo]),
            ("first.csv", 2, [ann, bo]),
            ("moved.csv", 5, [("1", None, "Ann"), bo]),
            ("null.csv", 6, [ann, ("2", "Bo", None)]),
            ("twice.csv", 7, [ann, bo, bo]),
        ],
    )
    found = {(r.source_file, r.original_file, r.records) for r in quality.redelivered_files(raw).collect()}
    assert found == {("copy.csv", "first.csv", 2), ("again.csv", "first.csv", 2)}


def test_records_are_read_once(spark, tmp_path):
    _records(spark, [("a.csv", 1, [("1", "Ann", "Ray")])]).write.parquet(f"{tmp_path}/rows")
    names = quality.redelivered_files(spark.read.parquet(f"{tmp_path}/rows")).select("source_file")
    assert names._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
