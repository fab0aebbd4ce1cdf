"""The trie equals one built naively. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from salesmart.llm.conversation_trie import conversation_trie, trie_nodes, turn_sequences
from salesmart.llm.radix_tree import Node, insert

SCHEMA = "conv_id long, turn long, role string, text string"


def _naive(sequences: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, turns in sequences.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    out = set()
    for path, ids in members.items():
        inside = [p for p in members if p[:len(path)] == path]
        longer = {p[:-1] for p in inside if len(p) > len(path)}
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in inside if p)
        ends = ",".join(str(i) for i in sorted(ids) if len(sequences[i]) == len(path))
        out.add((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids),
                 sum(len(p) == len(path) + 1 for p in inside), sum(p not in longer for p in inside), saved,
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def _random_conversations(seed: int) -> dict[int, list[tuple[str, str]]]:
    rng, out = random.Random(seed), {}
    for conv_id in rng.sample(range(-50, 5000), 400):
        base = list(out[rng.choice(list(out))]) if out and rng.random() < 0.7 else []
        base = base[:rng.randrange(len(base) + 1)]
        out[conv_id] = base + [(rng.choice(["user", "assistant", ""]), rng.choice(["", "é", "yes", "no", "日本", "x" * 90]))
                               for _ in range(rng.choice([0, 0, 1, 2, 5]))]
    for conv_id in range(10_000, 10_300):                   # a large group of copies
        out[conv_id] = [("user", "hello"), ("assistant", "hello you")]
    out[9_000] = [("user", str(i % 7)) for i in range(300)]     # a very long conversation
    return out


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_equals_naive_trie(spark, partitions):
    conversations = _random_conversations(int(partitions))
    rows = [(i, n, role or None, text or None) for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table = spark.createDataFrame(rows, SCHEMA)
        sequences = turn_sequences(table)
        empty = spark.createDataFrame([(i, []) for i, turns in conversations.items() if not turns], "conv_id long, turns array<string>")
        got = [tuple(r) for r in trie_nodes(sequences.unionByName(empty)).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(got) == len(set(got))
    assert set(got) == _naive(conversations)


def test_odd_turns(spark):
    rows = [(1, 1, "user", "b"), (1, None, "user", "a"), (1, 1, "user", "b"), (None, 0, "user", "lost"), (2, 5, None, None)]
    got = {tuple(r) for r in conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == _naive({1: [("user", "a"), ("user", "b"), ("user", "b")], 2: [("", "")]})
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_node_layouts_grow():
    root, keys = Node(b"", 0, 0), [bytes([i, j]) for i in range(256) for j in (0, 9)]
    random.Random(1).shuffle(keys)
    for n, key in enumerate(keys, 1):
        insert(root, key, key)
        assert len(list(root)) == len({k[0] for k in keys[:n]})
    for key in keys:
        node = root.child(key[0])
        while node.end < 2:
            node = node.child(key[1])
        assert node.values == [key]
