"""Delivered CSV files: header validation and landing of their records as raw rows.

``extract_files`` holds one row per delivered file with its whole text.
Headers are checked with built-in string functions. Records are parsed on the
executors, one file at a time, by Python's ``csv`` module through Arrow
batches: files differ in their headers, so each must bind its own columns by
name, which a single Spark CSV read (one header for all files) cannot do.
Parsing a file never leaves its task, and no file's records meet another's.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from petstar.schema import EXTRACT_FIELDS

BOM = "﻿"
# One CSV field: a double-quoted value (doubled quotes inside) or anything up to the next comma.
FIELD_PATTERN = r',("(?:[^"]|"")*"|[^,]*)'

RAW_SCHEMA = StructType([StructField(n, StringType()) for n in (*EXTRACT_FIELDS, "source_file", "source_row")])

_LONE_CR = re.compile("\r(?!\n)")

# Records that the parser returns at a time.
PART_RECORDS = 10_000


def header_line(body: Column) -> Column:
    """The first line of a file, without a leading byte-order mark or a trailing CR."""
    first = F.substring_index(body, "\n", 1)
    first = F.regexp_replace(first, "\r$", "")
    return F.regexp_replace(first, f"^{BOM}", "")


def split_csv_record(line: Column) -> Column:
    """The fields of one CSV line, quotes removed and doubled quotes undone."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )


def _sorted_list(values: Column) -> Column:
    return F.when(F.size(values) > 0, F.array_join(F.array_sort(values), ", "))


def validate_headers(files: DataFrame) -> DataFrame:
    """Per file: required fields missing from its header, extra header fields, and whether it may load."""
    required = F.array(*[F.lit(n) for n in EXTRACT_FIELDS])
    names = split_csv_record(header_line(F.col("body")))
    checked = files.select(
        "file_name",
        _sorted_list(F.array_except(required, names)).alias("missing_fields"),
        _sorted_list(F.array_except(names, required)).alias("extra_fields"),
    )
    return checked.withColumn("accepted", F.col("missing_fields").isNull())


def parse_body(body: str) -> tuple[list[str], Iterator[list[str]]]:
    """Header names and the records of one file; empty lines are skipped.

    Only LF and CRLF end a record; a CR alone is an ordinary character.
    """
    if body.startswith(BOM):
        body = body[1:]
    if _LONE_CR.search(body):
        # The parser would end a record there, so a character that the file doesn't have stands in for it.
        mark = next(c for c in map(chr, range(0xE000, 0xF8FF)) if c not in body)
        header, records = parse_body(_LONE_CR.sub(mark, body))
        return [f.replace(mark, "\r") for f in header], ([f.replace(mark, "\r") for f in r] for r in records)
    csv.field_size_limit(2**31 - 1)  # descriptions may be of any length
    reader = csv.reader(io.StringIO(body, newline=""), strict=False)
    header = next(reader, [])
    return header, (r for r in reader if r)


def file_records(file_name: str, body: str) -> Iterator[dict[str, list]]:
    """Columns of the raw rows of one accepted file, bound by header name, in parts of bounded length."""
    header, records = parse_body(body)
    position: dict[str, int] = {}
    for i, name in enumerate(header):
        position.setdefault(name, i)
    while part := list(islice(records, PART_RECORDS)):
        cols: dict[str, list] = {}
        for name in EXTRACT_FIELDS:
            i = position.get(name, len(header))
            cols[name] = [record[i] or None if i < min(len(record), len(header)) else None for record in part]
        yield cols | {"source_file": [file_name] * len(part), "source_row": cols["id"]}


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(n, pa.string()) for n in RAW_SCHEMA.names])
    for batch in batches:
        for name, body in zip(batch.column("file_name"), batch.column("body")):
            for part in file_records(name.as_py(), body.as_py()):
                yield pa.RecordBatch.from_pydict(part, schema=schema)


def land_records(files: DataFrame) -> DataFrame:
    """Raw rows (50 text fields verbatim, ``source_file``, ``source_row``) of files whose header is complete.

    Spark hands files to the parser in batches of
    ``spark.sql.execution.arrow.maxBytesPerBatch`` (64 MB unless set).
    """
    names = split_csv_record(header_line(F.col("body")))
    accepted = files.where(F.size(F.array_except(F.array(*[F.lit(n) for n in EXTRACT_FIELDS]), names)) == 0)
    return accepted.select("file_name", "body").mapInArrow(_parse_batches, RAW_SCHEMA)


def rejected_files(files: DataFrame) -> DataFrame:
    """Files that may not be loaded, with their sorted missing fields."""
    return validate_headers(files).where(~F.col("accepted")).select("file_name", "missing_fields")
