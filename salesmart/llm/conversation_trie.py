"""The prefix tree of all conversations: what they share from their first turn on.

Every turn gets an id of fixed width, and a conversation is the string of its ids. The strings are
sorted and cut into ranges. Each task builds an adaptive radix tree of its range and emits a node
wherever a turn ends. Only the paths to a range's first and last string can go on in another range;
those few nodes are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import Scratch, broadcast_if_small
from .radix_tree import Node, insert, shared_bytes

WIDTH = 20          # bytes of a turn id: a digest of role and text, then the length of the text
_PART = ("conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends string, node binary, parent binary, bytes long")
_NAMES = [column.split()[0] for column in _PART.split(", ")]
_NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string")


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns) of every conversation: the ids of its turns in order, as hexadecimal strings.

    Turns without a number come first. Turns with the same number go by role, then in a fixed
    order that does not depend on the order of rows; repeated rows are turns of their own. A null
    role or text counts as empty. Rows without a conversation id belong to no conversation and are
    left out.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct("turn", role.alias("role"), F.concat(digest, F.lpad(F.hex(F.octet_length(text)), 8, "0")).alias("id"))
    turns = conversations.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return turns.select("conv_id", F.col("turns.id").alias("turns"))


def _digests(key: bytes, depth: int) -> list[bytes]:
    """A digest of the first 0, 1, ... ``depth`` turns of a key."""
    running, out = hashlib.md5(), []
    for d in range(depth + 1):
        running.update(key[max(0, d - 1) * WIDTH:d * WIDTH])
        out.append(running.copy().digest())
    return out


def _nodes(root: Node, first: bytes, last: bytes) -> Iterator[tuple]:
    """Rows of ``_PART`` for every turn-aligned node of one range's tree.

    A node on the path to the first or last key is open: other ranges may hold more of it. Its row
    has a digest instead of final numbers and counts only the closed subtrees right below it.
    """
    order, at = [(root, -1)], 0
    while at < len(order):
        order.extend((child, at) for child in order[at][0])
        at += 1
    edges = [_digests(key, len(key) // WIDTH) for key in (first, last)]
    below = [[0, None, 0, 0, []] for _ in order]
    rows: list[list] = []
    for i in range(len(order) - 1, -1, -1):
        (node, up), (n, low, leaves, saved, tops) = order[i], below[i]
        for count, smallest, _ in node.values:
            n, low = n + count, smallest if low is None else min(low, smallest)
        shared = [shared_bytes(node.key, key) // WIDTH for key in (first, last)]
        top = node.start // WIDTH if up >= 0 else -1
        for depth in range(node.end // WIDTH, top, -1):
            size = int.from_bytes(node.key[depth * WIDTH - 4:depth * WIDTH]) if depth else 0
            texts = node.values if depth * WIDTH == node.end else ()
            if depth <= max(shared):
                edge = edges[0] if depth <= shared[0] else edges[1]
                closed = [rows[t] for t in tops if rows[t][8] is None]
                for child in closed:
                    child[9] = edge[depth]
                row = [low, depth, None, n, len(closed), leaves, saved, None, edge[depth], edge[depth - 1] if depth else None, size]
                for _, smallest, text in texts:
                    yield smallest, depth, None, None, None, None, None, text, edge[depth], None, None
                leaves = saved = 0
            else:
                leaves, saved = leaves + (not tops), saved + (n - 1) * size
                for t in tops:
                    rows[t][2] = low
                ends = hashlib.sha256(",".join(text for *_, text in texts).encode()).hexdigest()
                row = [low, depth, None, n, len(tops), leaves, saved, ends, None, None, None]
            tops = [len(rows)]
            rows.append(row)
        if up >= 0:
            total = below[up]
            total[0], total[1] = total[0] + n, low if total[1] is None else min(total[1], low)
            total[2], total[3] = total[2] + leaves, total[3] + saved
            total[4].extend(tops)
    yield from map(tuple, rows)


def _range_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    root, first, last = Node(b"", 0, 0), None, b""
    for batch in batches:
        pairs = zip(batch.column("key").to_pylist(), batch.column("conv_id").to_pylist())
        for key, group in groupby(pairs, lambda pair: pair[0]):
            ids = [conv_id for _, conv_id in group]
            insert(root, key, (len(ids), ids[0], ",".join(map(str, ids))))
            first, last = key if first is None else first, key
    rows = _nodes(root, first, last) if first is not None else iter(())
    while part := [row for _, row in zip(range(10_000), rows)]:
        yield pa.RecordBatch.from_pylist([dict(zip(_NAMES, row)) for row in part], _ARROW)


_ARROW = pa.schema([(name, {"string": pa.string(), "binary": pa.binary(), "int": pa.int32(), "long": pa.int64()}[kind])
                    for name, kind in (column.split() for column in _PART.split(", "))])


def _hashed_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined texts of each node; the texts come sorted and are never held together."""
    node, running, found = None, None, []
    for batch in batches:
        for key, text in zip(batch.column("node"), batch.column("ends")):
            key = key.as_py()
            if key != node:
                found += [(node, running.hexdigest())] if running else []
                node, running = key, hashlib.sha256()
            else:
                running.update(b",")
            running.update(text.as_buffer())
    found += [(node, running.hexdigest())] if running else []
    yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in found], pa.binary()), pa.array([h for _, h in found], pa.string())],
                                     ["node", "ends_sha256"])


def _joined_open_nodes(parts: DataFrame) -> list[tuple]:
    """The final numbers of all open nodes, each with its digest in front.

    There are at most two paths for each range of keys, so they fit on the driver.
    """
    open_parts = parts.where("node is not null")
    texts = open_parts.where("ends is not null").select("node", "conv_id", "ends")
    ends = texts.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(_hashed_ends, "node binary, ends_sha256 string")
    ends = {bytes(row.node): row.ends_sha256 for row in ends.collect()}
    rows = open_parts.where("n_convs is not null").groupBy("node", "parent", "depth", "bytes").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"))).collect()
    smallest = {bytes(row.node): row.conv_id for row in rows}
    below, out = defaultdict(lambda: [0, 0, 0]), []
    for row in sorted(rows, key=lambda row: -row.depth):
        children, leaves, saved = below[bytes(row.node)]
        children, leaves = children + row.n_children, leaves + row.n_leaves
        leaves, saved = leaves or 1, saved + row.saved_tokens + (row.n_convs - 1) * row.bytes
        parent = bytes(row.parent) if row.parent is not None else None
        if parent is not None:
            total = below[parent]
            below[parent] = [total[0] + 1, total[1] + leaves, total[2] + saved]
        out.append((bytes(row.node), row.conv_id, row.depth, smallest.get(parent), row.n_convs, children, leaves, saved,
                    ends.get(bytes(row.node), hashlib.sha256().hexdigest())))
    return out


def trie_nodes(sequences: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations in ``sequences`` (conv_id, turns).

    A node is named by its smallest member and its depth in turns; the root has depth 0 and counts
    conversations without turns too. Per node: the parent's smallest member, members, children,
    childless nodes in its subtree, the bytes of text that its subtree stores once instead of for
    every member, and a digest of the ids of the conversations that end there. Conversation ids must
    be distinct. Without conversations there are no nodes.
    """
    spark = sequences.sparkSession
    keys = sequences.select(F.unhex(F.array_join("turns", "")).alias("key"), "conv_id")
    with Scratch(spark, "trie") as scratch:
        ranges = keys.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
        parts = scratch.write(ranges.mapInArrow(_range_trees, _PART), keep=True)
        found = spark.createDataFrame(_joined_open_nodes(parts), "node binary, " + _NODE)
        found = scratch.write(found, keep=True)
    parents = broadcast_if_small(found.select(F.col("node").alias("parent"), F.col("conv_id").alias("open_parent")))
    closed = parts.where("node is null").join(parents, "parent", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "open_parent")).withColumnRenamed("ends", "ends_sha256")
    names = [column.split()[0] for column in _NODE.split(", ")]
    return closed.withColumn("depth", F.col("depth").cast("long")).select(names).unionByName(found.select(names))


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The prefix tree of a table of turns (conv_id, turn, role, text); see ``trie_nodes``."""
    return trie_nodes(turn_sequences(conversations))
