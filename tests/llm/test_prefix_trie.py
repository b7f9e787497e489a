"""The trie of conversation beginnings against one built from dictionaries. All turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from fleetlens.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def plain(conversations):
    """Per node: depth, smallest member, that of the parent, members, children, leaves, saved characters, ends."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    out = set()
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        parents = [n[:-1] for n in members if n]
        out.add((len(node), min(ids), min(members[node[:-1]]) if node else None, len(ids), parents.count(node),
                 sum(n not in parents for n in below), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                 hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest() if node in ends else None))
    return out


def found(spark, rows, ids=None):
    turns = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    extra = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    prefixes = prefix_trie.store_prefixes(turns, extra)
    result = prefix_trie.nodes(prefixes).join(prefix_trie.ends_digests(prefixes), "node", "left").select(
        "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256").collect()
    assert len(result) == len(set(result))
    return {tuple(r) for r in result}


@pytest.mark.parametrize("shard_rows", [100_000, 40])
def test_same_nodes_as_dictionaries(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(prefix_trie, "SHARD_ROWS", shard_rows)
    draw = random.Random(3)
    conversations = {i: [(draw.choice("ua"), draw.choice(["", "hi", "tell me more"])) for _ in range(draw.choice([0, 1, 3, 6]))]
                     for i in range(80)}
    conversations[80] = [("u", f"long {i}") for i in range(300)]
    rows = [(i, n, *turn) for i, turns in conversations.items() for n, turn in enumerate(turns)]
    draw.shuffle(rows)
    assert found(spark, rows, conversations) == plain(conversations)


def test_nulls_ties_and_repeated_rows(spark):
    rows = [(1, None, "u", "first"), (1, 0, None, None), (2, 5, "u", "first"), (2, 9, "", ""), (None, 1, "u", "x"),
            (3, 1, "u", "same"), (3, 1, "u", "same"), (4, 1, "a", "b"), (5, 1, "ab", "")]
    assert found(spark, rows) == plain({1: [("u", "first"), ("", "")], 2: [("u", "first"), ("", "")],
                                        3: [("u", "same")] * 2, 4: [("a", "b")], 5: [("ab", "")]})


def test_without_conversations_there_are_no_nodes(spark):
    assert found(spark, []) == set()
    assert found(spark, [], [7]) == plain({7: []})


def test_slots_are_minimal_and_verified():
    digests = np.random.default_rng(1).integers(0, 2**63, (5000, 2)).astype(np.uint64)
    table = prefix_trie.SlotTable(digests)
    assert sorted(table.slots(digests)) == list(range(5000))
    assert set(table.slots(digests + np.uint64(1))) == {-1}
