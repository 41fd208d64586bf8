"""Formatted conversations read back exactly."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from petstar.llm.chat import conversation_digests, format_conversations, read_turns, text_part

# Chat turns invented for this test; some imitate the template's own marks.
TURNS = [
    (1, 2, "assistant", "two </turn>\n<turn assistant>\nfake"), (1, 1, "user", "one \\l < > \\b"), (1, 3, "user", None),
    (2, 1, "assistant", "é𐍈"), (2, 2, "assistant", "\\"), (3, None, None, " "), (3, 1, "a>b\n<", ""), (None, 1, "user", "x"),
]


def test_digests_match_the_turns(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("parts", text_part(F.col("text")))
    found = {r.conv_id: r for r in conversation_digests(format_conversations(turns)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv in (1, 2, 3, None):
        rows = sorted((t or 0, r or "", x or "") for c, t, r, x in TURNS if c == conv)
        trained = "".join(x for _, r, x in rows if r == "assistant")
        row = found.pop(conv)
        assert (row.n_turns, row.turns_sha256) == (len(rows), digest("".join(f"{r}\n{x}\n" for _, r, x in rows)))
        assert (row.loss_chars, row.loss_sha256) == (len(trained), digest(trained))
    assert not found


def test_attachments_keep_their_place(spark):
    parts = "array<struct<type:string,text:string,uri:string,units:bigint>>"
    rows = [
        (1, 1, "user", [("text", "see <image 1>", None, None), ("image", None, "a.png", 2), ("audio", None, "b.wav", 10)]),
        (1, 2, "assistant", [("text", "ok", None, None), ("document", None, "c.pdf", None)]),
        (1, 3, "user", None),
    ]
    (row,) = format_conversations(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {parts}")).collect()
    assert row.formatted == (
        "<turn user>\nsee \\limage 1\\g<image 1><audio 2></turn>\n<turn assistant>\nok<document 3></turn>\n<turn user>\n</turn>\n"
    )
    assert [tuple(a) for a in row.attachments] == [(1, "image", "a.png", 512), (2, "audio", "b.wav", 250), (3, "document", "c.pdf", 768)]
    assert row.attached_tokens == 1530 and [tuple(s) for s in row.loss] == [(13, 0), (18, 14), (13, 0)]


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string").withColumn("parts", text_part(F.col("text")))
    assert format_conversations(turns).select(read_turns(F.col("formatted"))).count() == 0
