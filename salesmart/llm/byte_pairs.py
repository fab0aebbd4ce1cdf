"""Byte-level byte-pair encoding and decoding.

Each piece of a text is merged on its own. A segment tree over the piece's byte positions holds, in
every node, the smallest rank of a mergeable pair below it, leftmost first. A merge takes the root,
joins the pair and updates three leaves: the joined part, the part it swallowed and the live
neighbour before it. Pieces of similar length run through the same steps together.
"""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .vocabulary import PATTERN, parse_ranks, read_ranks

NONE = np.int32((1 << 31) - 1)
REMEMBERED = 1 << 24      # characters of the pieces whose ids a worker keeps, a few dozen for each piece's own cost
TOGETHER = 256


class PairEncoder:
    def __init__(self, content: bytes):
        self.ranks = parse_ranks(content)
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = pairs
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in sorted(pairs)], np.int32)
        self.split = regex.compile(PATTERN).findall
        self.tokens = pa.array([token for token, _ in sorted(self.ranks.items(), key=lambda x: x[1])], pa.large_binary())
        self.forget()

    def forget(self) -> None:
        self.known: defaultdict[str, int] = defaultdict(lambda: len(self.known))
        self.table = np.zeros(0, np.int32)
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.held = 0

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each joined pair, NONE where the vocabulary does not hold it."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.merged[at], NONE)

    def merge_together(self, pieces: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces of 2 to ``width`` bytes, width being a power of two: ids and their counts."""
        count, sizes = len(pieces), np.array([len(p) for p in pieces])
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(count, width)
        stride = width + 1
        part = np.full((count, stride), -1, np.int64)
        part[:, :width] = np.where(np.arange(width) < sizes[:, None], self.bytes[raw], -1)
        tree = np.full((count, 2 * width), NONE, np.int32)
        ranks = self.pair_ranks(part[:, :width - 1], part[:, 1:width])
        ranks[np.arange(1, width) >= sizes[:, None]] = NONE
        tree[:, width:2 * width - 1] = np.where(ranks < NONE, ranks * width + np.arange(width - 1, dtype=np.int32), NONE)
        for node in range(width - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
        part, tree = part.ravel(), tree.ravel()
        after, before = np.tile(np.arange(1, width + 2), count), np.tile(np.arange(-1, width), count)
        rows = np.flatnonzero(tree[1::2 * width] < NONE)
        while len(rows):
            best, text = tree[rows * (2 * width) + 1], rows * stride
            joined, at = np.divmod(best, np.int32(width))
            gone = after[text + at]
            following = after[text + gone]
            part[text + at], part[text + gone], after[text + at] = joined, -1, following
            before[text + following] = at
            previous = np.maximum(before[text + at], 0)
            inside, led = following < sizes[rows], before[text + at] >= 0
            right = np.where(inside, self.pair_ranks(part[text + at], part[text + following]), NONE)
            left = np.where(led, self.pair_ranks(part[text + previous], part[text + at]), NONE)
            left, right = (np.where(r < NONE, r * np.int32(width) + i.astype(np.int32), NONE)
                           for r, i in ((left, previous), (right, at)))
            # Where no neighbour stands before the pair, its leaf is the pair's own.
            nodes = (np.where(led, previous, at), at, gone)
            base = rows * (2 * width)
            for node, value in zip(nodes, (np.where(led, left, right), right, NONE)):
                tree[base + node + width] = value
            base, node = np.concatenate((base, base, base)), np.concatenate(nodes) + width
            while node[0] > 1:
                node >>= 1
                below = base + 2 * node
                tree[base + node] = np.minimum(tree[below], tree[below + 1])
            rows = rows[tree[rows * (2 * width) + 1] < NONE]
        part = part.reshape(count, stride)
        return part[part >= 0], (part >= 0).sum(1)

    def merge_long(self, piece: bytes) -> np.ndarray:
        """The same steps for one long piece."""
        size = len(piece)
        width = 1 << (size - 1).bit_length()
        part = self.bytes[np.frombuffer(piece, np.uint8)].tolist()
        # Rank times width exceeds 32 bits here, so the mark for no pair is higher than NONE.
        none, pairs = 1 << 62, self.pairs
        tree = [none] * (2 * width)

        def leaf(at: int, right: int) -> int:
            rank = pairs.get(part[at] << 32 | part[right]) if right < size else None
            return none if rank is None else rank * width + at

        def put(at: int, value: int) -> None:
            node = at + width
            tree[node] = value
            while node > 1:
                node >>= 1
                low = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == low:
                    break
                tree[node] = low

        for at in range(size - 1):
            tree[width + at] = leaf(at, at + 1)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        while tree[1] < none:
            joined, at = divmod(tree[1], width)
            gone = after[at]
            part[at], part[gone], after[at] = joined, -1, after[gone]
            if after[at] < size:
                before[after[at]] = at
            put(gone, none)
            put(at, leaf(at, after[at]))
            if before[at] >= 0:
                put(before[at], leaf(before[at], at))
        return np.array([x for x in part if x >= 0], np.int64)

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces not met before, in the order of their numbers."""
        groups = defaultdict(list)
        for number, piece in enumerate(pieces, len(self.starts)):
            data = piece.encode()
            whole = self.ranks.get(data)
            groups[1 << (len(data) - 1).bit_length() if whole is None else 0].append((number, data if whole is None else whole))
        added = np.zeros(len(pieces), np.int64)
        self.starts, self.lengths = np.r_[self.starts, added], np.r_[self.lengths, added]
        tables, size = [self.table], len(self.table)
        for width, group in groups.items():
            numbers, data = (list(x) for x in zip(*group))
            if width == 0:
                ids, counts = np.array(data), np.ones(len(data), np.int64)
            elif width <= TOGETHER:
                ids, counts = self.merge_together(data, width)
            else:
                merged = [self.merge_long(x) for x in data]
                ids, counts = np.concatenate(merged), np.array([len(x) for x in merged])
            self.starts[numbers], self.lengths[numbers] = size + np.cumsum(counts) - counts, counts
            tables.append(ids.astype(np.int32))
            size += len(ids)
        self.table = np.concatenate(tables)

    def encode(self, texts: list[str]) -> pa.ListArray:
        if self.held > REMEMBERED:
            self.forget()
        pieces = [self.split(text) for text in texts]
        numbers = np.fromiter(map(self.known.__getitem__, chain.from_iterable(pieces)), np.int64)
        new = list(islice(self.known, len(self.starts), None))
        self.held += sum(map(len, new)) + 40 * len(new)
        self._learn(new)
        lengths = self.lengths[numbers]
        total = np.r_[0, np.cumsum(lengths)]
        ids = self.table[np.arange(total[-1]) + np.repeat(self.starts[numbers] - total[:-1], lengths)]
        ends = total[np.cumsum([0, *map(len, pieces)])]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))


@lru_cache(maxsize=2)
def encoder(content: bytes) -> PairEncoder:
    """A ready encoder, built once per Python worker."""
    return PairEncoder(content)


def encode_texts(documents: DataFrame, text: str = "text", ranks: bytes | None = None) -> DataFrame:
    """Add ``ids``, the token ids of the whole text without special tokens; null and empty: none."""
    shared = documents.sparkSession.sparkContext.broadcast(ranks or read_ranks())

    @F.arrow_udf(T.ArrayType(T.IntegerType(), False))
    def encode(texts: pa.Array) -> pa.Array:
        coder, out, at = encoder(shared.value), [], 0
        while at < len(texts):
            part, size = [], 0
            while at < len(texts) and size < 1 << 18:
                part.append(texts[at].as_py() or "")
                size += len(part[-1])
                at += 1
            out.append(coder.encode(part))
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))

    return documents.withColumn("ids", encode(F.col(text)))


def decode_ids(documents: DataFrame, ids: str = "ids", ranks: bytes | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that the token ids stand for; null ids give no bytes."""
    shared = documents.sparkSession.sparkContext.broadcast(ranks or read_ranks())

    @F.arrow_udf(T.BinaryType())
    def decode(column: pa.Array) -> pa.Array:
        # Taking the tokens of all rows at once lays their bytes out one after another.
        ids = pc.fill_null(column, [])
        taken = encoder(shared.value).tokens.take(ids.flatten())
        _, ends, data = taken.buffers()
        ends = np.frombuffer(ends, np.int64)[taken.offset:taken.offset + len(taken) + 1]
        lengths = pc.list_value_length(ids).to_numpy(zero_copy_only=False)
        at = ends[np.cumsum(np.r_[0, lengths]).astype(np.int64)]
        whole = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(at), data])
        return whole.cast(pa.binary())

    return documents.withColumn("decoded", decode(F.col(ids)))
