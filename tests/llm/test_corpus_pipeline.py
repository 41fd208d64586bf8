"""The whole chain on made-up documents with copies, shared passages and odd rows."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_works_on_what_the_last_one_kept(spark, sf_small):
    # Good labelled texts serve as documents; copies of them are made here.
    docs, labels = (spark.read.parquet(f"{sf_small}/{name}.parquet") for name in ("documents", "labels"))
    good = docs.join(labels.where("quality = 1"), "doc_id", "left_semi").orderBy("doc_id").limit(30).collect()
    texts = list({r.text: None for r in good if len(r.text.split()) > 120})
    draw = random.Random(3)
    edited = texts[0].split()
    edited[draw.randrange(len(edited))] = "edited"
    passage = " ".join(texts[1].split()[:70])
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(100, "  " + texts[0]), (101, " ".join(edited)), (102, texts[2] + " " + passage), (102, texts[2] + " " + passage)]
    rows += [(103, None), (104, ""), (None, texts[3])]
    made = spark.createDataFrame([(i, t, "kept", 1) for i, t in rows], "doc_id long, text string, member string, words int")

    kept = made
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, sf_small)
        assert kept.columns == made.columns and kept.where("member <> 'kept'").count() == 0
    left = {r.doc_id: r.text for r in kept.collect()}
    assert 100 not in left and 101 not in left and 0 in left
    assert passage not in " ".join((left.get(102) or "").split())
    batches = corpus_pipeline.STAGES[-1][1](spark, kept, sf_small).collect()
    assert sorted(str(t.doc_id) for b in batches for t in b.texts) == sorted(str(r.doc_id) for r in kept.collect())


def test_no_documents(spark, sf_small):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    for _, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, sf_small)
        assert result.count() == 0
