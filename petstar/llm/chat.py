"""Conversations as training text, with typed content parts, in DataFrame operations only.

A turn reads ``<turn ROLE>``, a new line, its content, ``</turn>``, a new line.
Content is a list of parts. Text parts stand as they are, but for the three
characters ``\\``, ``<`` and ``>``, which become ``\\b``, ``\\l`` and ``\\g``: a
text can't form a mark of the template, and reading turns them back. Images,
audio and documents become placeholders such as ``<image 2>``, numbered in the
order in which they stand in the conversation; what they refer to, and the
tokens that they take once expanded, is listed beside the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tokens of one unit: an image tile, a second of audio, a page of a document.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 768}
PART = "struct<type:string,text:string,uri:string,units:bigint>"
_CLOSE = "</turn>\n"


def escaped(text: Column) -> Column:
    """The text without ``<`` and ``>``, in a form that ``unescaped`` turns back."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\b"))
    return F.replace(F.replace(text, F.lit("<"), F.lit("\\l")), F.lit(">"), F.lit("\\g"))


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    text = F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\g"), F.lit(">"))
    return F.replace(text, F.lit("\\b"), F.lit("\\"))


def text_part(text: Column) -> Column:
    """A content list that holds only ``text``."""
    return F.array(F.struct(F.lit("text"), text, F.lit(None), F.lit(None)).cast(PART))


def _visited(parts: Column) -> Column:
    """The parts in order with each attachment's number, 0 for text."""
    empty = F.array().cast(f"array<struct<part:{PART},number:int>>")
    start = F.struct(empty.alias("seen"), F.lit(0).alias("attached"))

    def visit(state: Column, part: Column) -> Column:
        attached = state["attached"] + F.when(part["type"].isin(*UNIT_TOKENS), 1).otherwise(0)
        number = F.when(part["type"].isin(*UNIT_TOKENS), attached).otherwise(0)
        row = F.struct(part.alias("part"), number.alias("number"))
        return F.struct(F.concat(state["seen"], F.array(row)).alias("seen"), attached.alias("attached"))

    return F.aggregate(parts, start, visit, lambda state: state["seen"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, parts).

    Columns: conv_id; formatted, the text; loss, for each turn where in the
    turn's text its trained part begins (from 1) and how many characters it
    has, which is the content of assistant turns and 0 elsewhere; attachments
    (number, type, uri, tokens) in order; attached_tokens, their sum. Turns
    stand in order of turn, role and content, those without a number first.
    Null roles, texts and part lists are empty; a null conv_id is a
    conversation too. Parts of an unknown type count as text.
    """
    types = F.create_map(*(F.lit(x) for pair in UNIT_TOKENS.items() for x in pair))
    rows = turns.select(
        "conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("parts", F.array().cast(f"array<{PART}>")).alias("parts")).alias("row")
    )
    whole = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("rows"))
    # Most turns are plain text; only conversations with attachments need them numbered across turns.
    attached = F.filter(F.flatten(F.col("rows.parts")), lambda p: p["type"].isin(*UNIT_TOKENS))
    offsets = F.aggregate(
        "rows",
        F.array(F.lit(0)),
        lambda sums, row: F.concat(
            sums, F.array(F.element_at(sums, -1) + F.size(F.filter(row["parts"], lambda p: p["type"].isin(*UNIT_TOKENS))))
        ),
    )
    placed = F.when(F.size(attached) > 0, offsets)

    def body(row: Column, place: Column) -> Column:
        before = F.coalesce(F.get(F.col("offsets"), place), F.lit(0))
        return F.array_join(
            F.transform(
                _visited(row["parts"]),
                lambda seen: F.when(
                    seen["number"] > 0,
                    F.concat(F.lit("<"), seen["part"]["type"], F.lit(" "), (seen["number"] + before).cast("string"), F.lit(">")),
                ).otherwise(escaped(seen["part"]["text"])),
            ),
            "",
        )

    head = lambda row: F.concat(F.lit("<turn "), escaped(row["role"]), F.lit(">\n"))
    pieces = F.transform("rows", lambda row, i: F.struct(row["role"].alias("role"), head(row).alias("head"), body(row, i).alias("body")))
    loss = F.transform(
        "pieces",
        lambda p: F.struct(
            (F.char_length(p["head"]) + 1).alias("start"),
            F.when(p["role"] == "assistant", F.char_length(p["body"])).otherwise(0).alias("chars"),
        ),
    )
    return (
        whole.withColumns({"offsets": placed, "attached": attached})
        .withColumn("pieces", pieces)
        .select(
            "conv_id",
            F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(_CLOSE))), "").alias("formatted"),
            loss.alias("loss"),
            F.transform(
                "attached",
                lambda p, i: F.struct(
                    (i + 1).alias("number"), p["type"].alias("type"), p["uri"].alias("uri"),
                    (types[p["type"]] * F.coalesce(p["units"], F.lit(1))).alias("tokens"),
                ),
            ).alias("attachments"),
        )
        .withColumn("attached_tokens", F.aggregate("attachments", F.lit(0).cast("bigint"), lambda n, a: n + a["tokens"]))
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before formatting."""
    return F.transform(
        turn_texts(formatted),
        lambda turn: F.struct(
            unescaped(F.substring(F.substring_index(turn, ">\n", 1), 7, 1 << 30)).alias("role"),
            unescaped(F.substr(turn, F.instr(turn, ">\n") + 2)).alias("text"),
        ),
    )


def turn_texts(formatted: Column) -> Column:
    """The formatted text of each turn, without its closing mark."""
    parts = F.split(formatted, _CLOSE)
    return F.slice(parts, 1, F.size(parts) - 1)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of formatted conversations, all read back from the formatted text and its loss mask."""
    trained = F.array_join(
        F.zip_with(
            turn_texts(F.col("formatted")), "loss", lambda text, mask: unescaped(F.substr(text, mask["start"], mask["chars"]))
        ),
        "",
    )
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return conversations.withColumns({"turns": read_turns(F.col("formatted")), "trained": trained}).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
