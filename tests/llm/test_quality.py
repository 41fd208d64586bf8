"""Quality rules: accuracy on documents that training never sees, and odd rows."""

from __future__ import annotations

import random

from petstar.llm.quality import good_documents, quality_scores


def test_held_out_accuracy(spark, sf_mid):
    docs, labels = (spark.read.parquet(f"{sf_mid}/{name}.parquet") for name in ("documents", "labels"))
    found = quality_scores(docs, labels)
    assert found.count() == docs.count() and found.where("score < 0 OR score > 1 OR score IS NULL").count() == 0
    tested = found.join(labels, "doc_id").where("held_out").select("predicted", "quality").collect()
    good = [r.predicted for r in tested if r.quality == 1]
    bad = [r.predicted for r in tested if r.quality == 0]
    assert sum(good) >= 0.97 * len(good) and sum(bad) <= 0.3 * len(bad)


def test_odd_rows_and_missing_labels(spark):
    draw = random.Random(1)
    rows = [(i, " ".join(draw.choice(["a", "b", "Cat."]) for _ in range(50)), "s") for i in range(20)]
    rows += [(100, None, None), (101, "", "s"), (None, "x", "s"), (102, "long " * 50_000, "s"), (1, "again", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, statistics string")
    labels = spark.createDataFrame([(1, 1), (2, None), (3, 1)], "doc_id long, quality int")
    assert quality_scores(docs, labels).where("score BETWEEN 0 AND 1").count() == len(rows)
    assert good_documents(docs, labels).count() == len(rows)
    assert quality_scores(docs, labels.limit(0)).where("score = 0.5").count() == len(rows)
    assert quality_scores(docs.limit(0), labels).count() == 0
