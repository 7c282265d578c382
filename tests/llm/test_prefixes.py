"""The tree of conversation beginnings against one built in plain Python."""

import hashlib
import random
from collections import defaultdict

import pytest

from benchmarq.llm.prefixes import conversation_tree

SCHEMA = "conv_id long, turn int, role string, text string, node string, at int"


def expected(turns, conversations=()):
    kept = defaultdict(list, {i: [] for i in conversations if i is not None})
    for i, turn, role, text, *_ in turns:
        if i is not None:
            kept[i].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {i: [t[2:] for t in sorted(own)] for i, own in kept.items()}
    nodes, below = defaultdict(list), defaultdict(list)
    for i, talk in talks.items():
        for depth in range(len(talk) + 1):
            nodes[tuple(talk[:depth])].append(i)
    for start in nodes:
        if start:
            below[start[:-1]].append(start)
    rows, totals = [], {}
    for start in sorted(nodes, key=len, reverse=True):
        own = (len(nodes[start]) - 1) * len(start[-1][1]) if start else 0
        totals[start] = sum(totals[k][0] for k in below[start]) or 1, own + sum(totals[k][1] for k in below[start])
        ends = ",".join(str(i) for i in sorted(nodes[start]) if len(talks[i]) == len(start))
        parent = min(nodes[start[:-1]]) if start else None
        rows.append((min(nodes[start]), len(start), parent, len(nodes[start]), len(below[start]), *totals[start], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up_turns():
    """Invented chat: common beginnings, 300 copies of one conversation, one very long conversation and its copy."""
    pick = random.Random(3)
    turns = []
    for i in range(60):
        turns += [(i, k, pick.choice(["user", "bot", None]), pick.choice(["hi", "hello", "", None, "é"]), "x", 1) for k in range(pick.randrange(1, 6))]
    turns += [(i, k, "user", f"same {k}", "x", 1) for i in range(100, 400) for k in range(3)]
    turns += [(i, k, "user", f"long {k // 2}", "x", 1) for i in (7000, 7001) for k in range(900)] + [(7001, None, "user", "first", "x", 1)] * 2
    turns += [(7002, 5, "user", "long 0", "x", 1)] * 2 + [(None, 1, "user", "nobody", "x", 1)]
    pick.shuffle(turns)
    return turns


@pytest.mark.parametrize("coalesce", ["true", "false"])  # false: long conversations lie in several parts
def test_tree(spark, coalesce):
    turns, known = made_up_turns(), [(5,), (8000,), (8001,), (8001,), (None,)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        tree = conversation_tree(spark.createDataFrame(turns, SCHEMA), spark.createDataFrame(known, "conv_id long"))
        assert sorted((tuple(r) for r in tree.collect()), key=str) == expected(turns, [i for i, in known])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_without_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_tree(empty).count() == 0
    (root,) = conversation_tree(empty, spark.createDataFrame([(4,), (30,)], "conv_id long")).collect()
    assert tuple(root) == expected([], [4, 30])[0]
