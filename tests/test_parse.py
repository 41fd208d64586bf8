"""Integers are read the same whether or not their text is plain."""

from __future__ import annotations

from petstar.functions.parse import parse_int


def test_integers_of_all_spellings(spark):
    # Texts made up for the test; the one before the last is in Arabic digits.
    texts = {
        "12": 12, "0": 0, "-7": -7, "2147483647": 2147483647, "2147483648": None, "+5": 5, "-0": 0, "007": 7, " 8\t": 8,
        "3.9": 3, "3.": 3, ".5": None, "1e3": None, "1,000": None, "4\x00": None, "": None, " ": None, "٣": None, None: None,
    }
    rows = spark.createDataFrame([(text,) for text in texts], "text string").select("text", parse_int("text").alias("value")).collect()
    assert {row.text: row.value for row in rows} == texts
