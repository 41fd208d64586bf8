"""The trie's nodes against prefixes counted one by one, whatever the blocks and partitions."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from petstar.llm.conversation_trie import conversation_turns, prefix_nodes

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>"


def counted(conversations):
    """Every node's row, from all prefixes of all conversations."""
    members = defaultdict(list)
    for i, turns in conversations:
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((i, len(turns) == depth))
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows = []

    def visit(node):
        saved = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        leaves = 0 if children[node] else 1
        for child in children[node]:
            more_saved, more_leaves = visit(child)
            saved, leaves = saved + more_saved, leaves + more_leaves
        ends = ",".join(str(i) for i in sorted(i for i, done in members[node] if done))
        smallest = min(i for i, _ in members[node])
        above = min(i for i, _ in members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((smallest, len(node), above, len(members[node]), len(children[node]), leaves, saved, digest))
        return saved, leaves

    if conversations:
        visit(())
    return sorted(rows, key=str)


def made_conversations(seed, count):
    """Invented conversations of few different turns, so that many share a prefix and some are equal or empty."""
    draw = random.Random(seed)
    turns = [(role, text) for role in ("user", "assistant") for text in ("", "yes", "no thank you", "a  b\tc")]
    ids = draw.sample(range(-50, 5000), count)
    return [(i, draw.choices(turns, [9, 3, 2, 1, 1, 1, 1, 1], k=draw.choice([0, 1, 2, 2, 3, 9]))) for i in ids]


@pytest.mark.parametrize("count, block", [(0, 10), (1, 1), (60, 1), (300, 3), (300, 7), (400, 100_000)])
def test_nodes(spark, count, block):
    conversations = made_conversations(count, count)
    found = prefix_nodes(spark.createDataFrame(conversations, SCHEMA).repartition(3), block)
    assert sorted(map(tuple, found.collect()), key=str) == counted(conversations)


def test_most_conversations_equal(spark):
    conversations = [(i, [("user", "good morning")] * (2 + (i % 10 == 0))) for i in range(500)]
    found = prefix_nodes(spark.createDataFrame(conversations, SCHEMA), 20)
    assert sorted(map(tuple, found.collect()), key=str) == counted(conversations)


def test_rows_without_id_or_turns(spark):
    found = prefix_nodes(spark.createDataFrame([(None, [("user", "a")]), (3, None), (3, [])], SCHEMA)).collect()
    assert [(r.conv_id, r.depth, r.n_convs) for r in found] == [(3, 0, 2)]


def test_turns_in_order(spark):
    rows = [(1, 2, "user", "c", 0), (1, None, None, "a", 0), (1, 1, "user", None, 0), (1, 1, "assistant", "b", 0)]
    found = conversation_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns int")).first()
    assert list(map(tuple, found.turns)) == [("", "a"), ("assistant", "b"), ("user", ""), ("user", "c")]
