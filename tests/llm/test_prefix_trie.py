"""The prefix trie against one built from whole conversations, and its slot table."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from tidewater.llm import prefix_trie as trie

TURNS = "conv_id long, turn int, role string, text string, depth string, high int"


def expected(conversations):
    """Every node by its sequence of turns, summed over its children."""
    members, children = defaultdict(list), defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out = {}
    for node in sorted(members, key=len, reverse=True):
        below = [out[c] for c in children[node]]
        saved = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0) + sum(b[6] for b in below)
        ends = ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
        out[node] = (members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]),
                     len(below), sum(b[5] for b in below) or 1, saved, hashlib.sha256(ends.encode()).hexdigest())
    return sorted(out.values(), key=lambda r: r[:2])


@pytest.mark.parametrize("shard", [1, 4, 50_000])
def test_trie_equals_brute_force(spark, shard, monkeypatch):
    monkeypatch.setattr(trie, "IDS_PER_PIECE", 3)
    rng = random.Random(shard)
    # made-up chat turns, with nulls, empty and long texts, and many equal conversations
    turn = lambda: (rng.choice(["user", "bot", None]), rng.choice(["hi", "", None, "é" * 3000, "why?"]))
    stems = [[turn() for _ in range(4)] for _ in range(3)]
    rows = {c: [("user", "hello")] * 3 if c % 3 == 0 else rng.choice(stems)[: rng.randint(1, 4)] + [turn() for _ in range(rng.randint(0, 3))]
            for c in range(-2, 80)}
    flat = [(c, None if i == 0 else i, *t, "x", 1) for c, turns in rows.items() for i, t in enumerate(turns)]
    turns = spark.createDataFrame([*flat, (None, 1, "user", "of nobody", None, None)], TURNS).repartition(5)
    silent = spark.createDataFrame([(500,), (500,), (None,), (3,)], "conv_id long")
    conversations = {c: [(r or "", t or "") for r, t in turns_] for c, turns_ in rows.items()} | {500: []}
    got = sorted(map(tuple, trie.prefix_trie(turns, silent, shard_conversations=shard).collect()), key=lambda r: r[:2])
    assert got == expected(conversations)


def test_repeated_rows_and_empty_table(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a", None, None)] * 2, TURNS)
    assert [r.depth for r in trie.prefix_trie(turns).orderBy("depth").collect()] == [0, 1, 2]
    assert trie.prefix_trie(turns.limit(0)).count() == 0


def test_slots_are_minimal_and_perfect():
    high, low = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, (2, 20_000))
    table = trie.SlotTable(high, low)
    assert sorted(table.slots) == list(range(20_000))
    assert (table.find(high, low) == table.slots).all() and (table.find(low, high) == -1).all()
