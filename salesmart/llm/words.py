"""Hashed words and shingles of Arrow text batches, and corpus-wide rarity of such hashes.

A word is a maximal run of bytes other than space and the control characters tab to carriage
return, with A-Z lower-cased. Words and shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES, CHUNK_ROWS = 1 << 18, 1000      # a task holds the working arrays of one slice of texts
BUCKETS = 1 << 17
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_rng = np.random.default_rng(20_011)
_CODE_EXACT = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_CODE_LOWER = _CODE_EXACT.copy()
_CODE_LOWER[65:91] = _CODE_LOWER[97:123]
_STEP = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base modulo 2**64, and of its inverse."""
    if len(_powers["up"]) < n:
        size = 1 << max(1, n - 1).bit_length()
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def running_hash(data: np.ndarray, code: np.ndarray = _CODE_EXACT) -> np.ndarray:
    """Running polynomial hash: entry i covers the first i bytes."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(code[data] * powers(len(data))[0], out=out[1:])
    return out


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive slices of a text column as (first row, bytes, row offsets).

    A slice ends once it holds ``limit`` bytes, so only a single longer text exceeds it, or
    ``CHUNK_ROWS`` texts.
    """
    column = pc.fill_null(pa.array(column) if not isinstance(column, pa.Array) else column, "")
    column = column.cast(pa.large_binary())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        end = min(end, row + CHUNK_ROWS)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end
    # Workers are reused, so hand the batch's memory back before the next stage needs it.
    pa.default_memory_pool().release_unused()


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first byte, end byte) of every word, and the word offset of every row."""
    if not len(data):
        empty = np.zeros(0, np.int64)
        return empty.astype(np.uint64), empty, empty, np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts_of_rows = offsets[:-1][offsets[:-1] < len(data)]
    first[starts_of_rows] = inside[starts_of_rows]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    total, down = running_hash(data, _CODE_LOWER), powers(len(data))[1]
    hashes = mix((total[ends] - total[starts]) * down[starts])
    return hashes, starts, ends, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; shorter texts give their whole sequence as one."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    out = np.full(n, size, np.uint64)
    for i in range(size):
        out += words[i:i + n] * _STEP[i % 64] + np.uint64(i)
        if i >= 63:
            out = mix(out)
    return mix(out)


def rarity(hashes: DataFrame, column: str = "bucket", count: str = "n") -> np.ndarray:
    """Occurrences per hash bucket as one fixed-size array, whatever the size of the corpus.

    ``hashes`` holds partial counts per bucket. The array orders tokens from rare to frequent;
    tokens that share a bucket count together, which affects speed but never a result.
    """
    table = hashes.groupBy(column).agg(F.sum(count).alias(count)).toArrow()
    out = np.zeros(BUCKETS, np.int64)
    out[table[column].to_numpy()] = table[count].to_numpy()
    return out


def bucket_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int64)


def bucket_batch(counts: np.ndarray) -> pa.RecordBatch:
    """The non-zero entries of a partial bucket count."""
    at = np.flatnonzero(counts)
    return pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(counts[at], pa.int64())], ["bucket", "n"])


def octaves(frequency: np.ndarray) -> np.ndarray:
    """The frequency of every bucket as the leading six bits of a sort key."""
    return np.log2(np.maximum(frequency, 1)).astype(np.uint64) << np.uint64(58)


def by_rarity(hashes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Tokens that sort from rare to frequent: six bits for the octave of frequency, the rest hash."""
    return order[bucket_of(hashes)] | (hashes >> np.uint64(6))


def ordered_sets(hashes: np.ndarray, group: np.ndarray, groups: int,
                 order: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct tokens of every group, rare ones first: (token, group, place, set sizes)."""
    token = by_rarity(hashes, order)
    sorted_ = np.lexsort((token, group))
    token, group = token[sorted_], group[sorted_]
    if len(token):
        new = np.r_[True, (token[1:] != token[:-1]) | (group[1:] != group[:-1])]
        token, group = token[new], group[new]
    sizes = np.bincount(group, minlength=groups)
    return token, group, np.arange(len(token)) - (np.cumsum(sizes) - sizes)[group], sizes


def bitmaps(tokens: np.ndarray, group: np.ndarray, groups: int, longs: int) -> pa.ListArray:
    """One bitmap of ``longs`` 64-bit numbers per group, with a bit set for each of its tokens."""
    bits = np.zeros((groups, 64 * longs), bool)
    bits[group, (tokens & np.uint64(64 * longs - 1)).astype(np.int64)] = True
    packed = np.packbits(bits, axis=1).view(np.int64).ravel()
    return pa.ListArray.from_arrays(pa.array(np.arange(0, len(packed) + 1, longs), pa.int32()), pa.array(packed))


def may_be_similar(bits: Column, other_bits: Column, sizes: Column, percent: int, longs: int) -> Column:
    """False only for sets that cannot reach the similarity.

    Every bit in which two bitmaps differ stands for at least one word that only one set holds;
    ``sizes`` is the sum of both set sizes and ``longs`` the length of the bitmaps.
    """
    differing = sum(F.bit_count(F.get(bits, F.lit(i)).bitwiseXOR(F.get(other_bits, F.lit(i)))) for i in range(longs))
    return (100 + percent) * (sizes - differing) >= 2 * percent * sizes
