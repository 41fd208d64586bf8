"""Writing the quarantine: both outcomes in one pass, without sorting whole rows first."""

from __future__ import annotations

import tempfile

from petstar.operators import quality as operators
from petstar.plans import quality

WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


def test_rows_are_not_sorted_by_outcome(spark, sf_small, monkeypatch):
    seen = []
    with_outcome = operators.with_outcome
    monkeypatch.setattr(operators, "with_outcome", lambda raw: seen.append(raw.sparkSession.conf.get(WRITERS)) or with_outcome(raw))
    before = spark.conf.get(WRITERS)
    target = f"{tempfile.mkdtemp(prefix='quarantine-')}/rows"
    bad = quality.quarantine_bad_rows(spark, sf_small, target)
    stored = {r["outcome"]: r["count"] for r in spark.read.parquet(target).groupBy("outcome").count().collect()}
    assert int(seen[0]) > 2 and spark.conf.get(WRITERS) == before
    assert bad.count() == stored["quarantined"] and sum(stored.values()) == spark.read.parquet(f"{sf_small}/pet_sale_rows.parquet").count()
