"""Find training documents that contain test items, copied, edited or paraphrased.

Item and passage are aligned word by word (Smith-Waterman): a matching word adds 2, a replaced, added
or missing word costs 1. An alignment that scores a share s of a full copy of n words holds at least
s * n - 1 pairs of matching words between which at most one word was replaced, added or dropped.
These pairs are the seeds. As so many places of the item survive in any copy worth reporting, its
rarest places suffice to search by, and common phrases start no alignment.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import Scratch, broadcast_if_small
from .words import BUCKETS, bucket_batch, bucket_of, mix, rarity, text_chunks, word_hashes

BLOCK_BYTES = 32 << 20
HITS_AT_ONCE, CELLS_AT_ONCE = 1 << 18, 1 << 18


def word_pairs(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash, place of the first word) of all words of a row with the next one and the one after it."""
    hashes, places = [], []
    for gap in (1, 2):
        place = np.flatnonzero(rows[gap:] == rows[:-gap])
        hashes.append(mix(words[place] * np.uint64(3) + mix(words[place + gap])))
        places.append(place)
    return np.concatenate(hashes), np.concatenate(places)


class _Items:
    """One block of test items: their hashed words and, in ``seed``, the sorted word pairs to search by."""

    def __init__(self, texts: pa.Array, least: float):
        self.least = least
        parts = [(words, row, at) for row, words, at in _words(texts)]
        self.words = np.concatenate([np.zeros(0, np.uint64), *(p[0] for p in parts)])
        self.size = np.concatenate([np.zeros(0, np.int64), *(np.diff(p[2]) for p in parts)])
        self.start = np.cumsum(self.size) - self.size
        # How many places with a surviving pair an alignment has at least.
        self.survive = np.ceil(least * self.size - 1e-9).astype(np.int64) - 1
        self.item = np.repeat(np.arange(len(self.size)), self.size)
        self.seed, self.place = word_pairs(self.words, self.item)
        self._sort()

    def _sort(self) -> None:
        order = np.argsort(self.seed, kind="stable")
        self.seed, self.place = self.seed[order], self.place[order]

    def search_by_rare_places(self, frequency: np.ndarray) -> None:
        """Keep the seeds of as many of the rarest places as one of them must survive."""
        cost = np.bincount(self.place, frequency[bucket_of(self.seed)], len(self.words)).astype(float)
        cost[(self.start + self.size - 1)[self.size > 0]] = np.inf      # the last word starts no pair
        order = np.lexsort((cost, self.item))
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order)) - self.start[self.item[order]]
        wanted = (rank < (self.size - self.survive)[self.item]) & (self.survive > 0)[self.item]
        keep = wanted[self.place]
        self.seed, self.place = self.seed[keep], self.place[keep]

    def words_of(self, item: int) -> np.ndarray:
        return self.words[self.start[item]:self.start[item] + self.size[item]]


def _words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for row, data, offsets in text_chunks(texts):
        words, _, _, at = word_hashes(data, offsets)
        yield row, words, at


def _count_seeds(shared):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds, counts = np.unique(shared.value.seed), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, words, at in _words(batch.column("text")):
                found, _ = word_pairs(words, np.repeat(np.arange(len(at) - 1), np.diff(at)))
                if len(found) and len(seeds):
                    known = seeds[np.minimum(np.searchsorted(seeds, found), len(seeds) - 1)] == found
                    counts += np.bincount(bucket_of(found[known]), minlength=BUCKETS)
        yield bucket_batch(counts)
    return scan


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of each item with its passage: score and end position.

    A matching word adds 2; a replaced, added or missing word costs 1.
    """
    rows, columns = max(map(len, items)), max(map(len, passages))
    item, passage = np.zeros((len(items), rows), np.uint64), np.zeros((len(items), columns), np.uint64)
    for i, (a, b) in enumerate(zip(items, passages)):
        item[i, :len(a)], passage[i, :len(b)] = a, b
    before = np.zeros((len(items), columns + 1), np.int32)
    step = np.arange(columns + 1, dtype=np.int32)
    best, end = np.zeros(len(items), np.int32), np.zeros(len(items), np.int64)
    for r in range(rows):
        same = (passage == item[:, r:r + 1]) & (passage != 0)
        now = np.zeros_like(before)
        now[:, 1:] = np.maximum(np.maximum(before[:, :-1] + np.where(same, 2, -1), before[:, 1:] - 1), 0)
        before = np.maximum.accumulate(now + step, axis=1) - step
        top = before.argmax(1)
        score = np.take_along_axis(before, top[:, None], 1)[:, 0]
        end, best = np.where(score > best, top, end), np.maximum(score, best)
    return best, end


def _candidates(items: _Items, words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Rows (text, item, block): where an alignment may lie, in steps of the item's length."""
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    found, place = word_pairs(words, text)
    low, high = np.searchsorted(items.seed, found), np.searchsorted(items.seed, found, "right")
    hit = np.flatnonzero(high > low)
    parts, total = [np.zeros((0, 3), np.int64)], np.cumsum((high - low)[hit])
    # A seed that many items share is followed in bounded pieces.
    for part in np.split(hit, np.flatnonzero(np.diff(total // HITS_AT_ONCE)) + 1):
        times = (high - low)[part]
        seed = np.repeat(low[part] - np.cumsum(times) + times, times) + np.arange(times.sum())
        where, item = np.repeat(place[part], times), items.item[items.place[seed]]
        offset = where - at[text[where]] - (items.place[seed] - items.start[item])
        parts.append(np.unique(np.stack([text[where], item, offset // items.size[item]], axis=1), axis=0))
    return np.unique(np.concatenate(parts), axis=0)


def _enough_pairs(item: np.ndarray, passage: np.ndarray, least: int) -> bool:
    """Whether as many places of the item have a pair in the passage as an alignment needs."""
    seeds, places = word_pairs(item, np.zeros(len(item), np.int8))
    return len(np.unique(places[np.isin(seeds, word_pairs(passage, np.zeros(len(passage), np.int8))[0])])) >= least


def _align_candidates(shared, item_ids):
    def aligned(found: list[tuple]) -> Iterator[tuple]:
        """(text, item, score, first word, end word) of a group of (text, item, first word, passage)."""
        own, passages = [shared.value.words_of(x[1]) for x in found], [x[3] for x in found]
        score, end = align(own, passages)
        _, begin = align([x[::-1] for x in own], [x[:e][::-1] for x, e in zip(passages, end)])
        for (text, item, at, _), words, s, e, b in zip(found, own, score, end, begin):
            if s >= 2 * len(words) * shared.value.least - 1e-9:
                yield text, item, s / (2 * len(words)), at + e - b, at + e

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column("text")):
                words, starts, ends, at = word_hashes(data, offsets)
                best, group, cells = {}, [], 0

                def settle() -> None:
                    for text, item, score, first, end in aligned(group) if group else ():
                        match = (score, int(starts[first] - offsets[text]), int(ends[end - 1] - offsets[text]))
                        best[text, item] = max(match, best.get((text, item), match))

                for text, item, block in _candidates(items, words, at).tolist():
                    size = int(items.size[item])
                    # Added words may widen an alignment by what the score leaves to spend.
                    spare = ceil(2 * size * (1 - items.least))
                    first = max(at[text], at[text] + block * size - spare)
                    passage = words[first:max(first, min(at[text + 1], at[text] + (block + 2) * size + spare))]
                    if not _enough_pairs(items.words_of(item), passage, items.survive[item]):
                        continue
                    if (len(group) + 1) * max(cells, len(passage)) > CELLS_AT_ONCE:
                        settle()
                        group, cells = [], 0
                    group.append((text, item, first, passage))
                    cells = max(cells, len(passage))
                settle()
                if best:
                    texts, found = zip(*best)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(pa.array([row + t for t in texts])),
                         item_ids.value.take(pa.array(found)), *(pa.array(c) for c in zip(*best.values()))],
                        ["id", "item_id", "score", "start", "end"])
    return scan


def find_contamination(documents: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", least: float = 0.5) -> DataFrame:
    """One row per document and test item found in it: (doc_id, item_id, score, start, end).

    ``score`` is the best alignment's score over that of a full copy; every pair that reaches ``least``
    is found. start and end are the byte positions of the aligned passage. Items of at most 1 / ``least``
    words and null texts match nothing. Items are compared in blocks of bounded size, so there may be
    any number. Every repeated document gets its own rows; repeated items are reported by each of their ids.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    wanted = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).where("text is not null")
    matches = T.StructType([texts.schema["id"], wanted.schema["item_id"], T.StructField("score", T.DoubleType()),
                            T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    blocks = 1 + (wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    found = []
    with Scratch(spark, "contamination") as scratch:
        for block in range(blocks):
            table = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
            content = _Items(pa.concat_arrays(table["text"].chunks or [pa.array([], pa.string())]), least)
            counted = texts.select("text").mapInArrow(_count_seeds(spark.sparkContext.broadcast(content)), "bucket long, n long")
            content.search_by_rare_places(rarity(counted))
            item_ids = pa.concat_arrays(table["item_id"].chunks or [pa.array([], table["item_id"].type)])
            scan = _align_candidates(spark.sparkContext.broadcast(content), spark.sparkContext.broadcast(item_ids))
            found.append(scratch.write(texts.mapInArrow(scan, matches), keep=True))
    return reduce(DataFrame.unionByName, found).withColumnsRenamed({"id": id, "item_id": item_id})


def remove_contaminated(documents: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents without any test item, with all their columns."""
    whole = F.coalesce(documents[text], F.lit(""))
    key = F.xxhash64(whole, F.octet_length(whole))
    found = find_contamination(documents.select(key.alias("key"), documents[text].alias("text")), items,
                               id="key", text="text", **options).select("key").distinct()
    return documents.join(broadcast_if_small(found), key == found["key"], "left_anti")
