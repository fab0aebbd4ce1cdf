"""Link texts whose sets of word shingles have a Jaccard similarity of at least a threshold.

Candidates come from a size-aware join. Sets are ordered from rare to frequent shingles, so two
sets that overlap enough share shingles among their first ones:

* small sets enumerate all pairs of their first shingles, which hardly ever agree by chance;
* large sets, for which pairs would be too many, meet in inverted lists of single shingles, to
  which small sets only add themselves if they are long enough to be linked with a large one.

The size at which sets count as large is where the estimated cost of both is lowest, from the
corpus' own set sizes and list lengths.

Links are only needed up to connectivity. In rounds, one member of each list is compared with the
others, which settles groups of copies in linear time. Only members of a list which are not connected
by then are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import Scratch, broadcast_if_small
from .components import connected_components
from .words import (BUCKETS, bitmaps, bucket_batch, bucket_of, by_rarity, may_be_similar, mix, octaves, rarity, shingle_hashes,
                    text_chunks, word_hashes)

_LONGS = 16
POSTINGS_AT_ONCE = 100_000


def _all_shingles(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    for row, data, offsets in text_chunks(column):
        words, _, _, at = word_hashes(data, offsets)
        for i in range(len(offsets) - 1):
            yield row + i, shingle_hashes(words[at[i]:at[i + 1]], size)


def _sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    for row, found in _all_shingles(column, size):
        yield row, np.unique(found)


def _count_shingles(size: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sizes = np.zeros(BUCKETS, np.int64), {}
        for batch in batches:
            for _, found in _all_shingles(batch.column("text"), size):
                np.add.at(counts, bucket_of(found), 1)
                sizes[len(found)] = sizes.get(len(found), 0) + 1
        # Set sizes travel in the same table, below zero.
        yield bucket_batch(counts)
        yield pa.RecordBatch.from_arrays([pa.array([-1 - k for k in sizes], pa.int64()),
                                          pa.array(list(sizes.values()), pa.int64())], ["bucket", "n"])
    return scan


def _first(n: int, percent: int, shared: int) -> int:
    """How many of its first shingles a set of n needs to share ``shared`` with any linked one."""
    return min(n, n - -(-percent * n // 100) + shared)


def choose_boundary(sizes: dict[int, int], list_length: float, percent: int) -> int:
    """The set size from which inverted lists cost less than enumerated pairs."""
    def cost(n: int) -> float:
        first = _first(n, percent, 2)
        return first * (first - 1) / 2 - _first(n, percent, 1) * (1 + list_length / 10)

    cheaper = [n for n in sorted(sizes) if n > 3 and cost(n) > 0]
    return cheaper[0] if cheaper else max(sizes, default=0) + 1


def _list_length(frequency: np.ndarray, percent: int) -> float:
    """How many sets share a shingle, on average over the rare ones that sets are searched by."""
    rare = np.sort(frequency)
    rare = rare[np.cumsum(rare) * 100 <= (100 - percent) * rare.sum()]
    # Shingles that only share a bucket add the buckets' mean count.
    return max(1.0, float((rare.astype(float) ** 2).sum() / max(1, rare.sum()) - rare.mean())) if len(rare) else 1.0


def _postings(size: int, percent: int, boundary: int, shared):
    def keys_of(found: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The search keys of one ordered set, each with its place in the set."""
        n, first = len(found), found[:_first(len(found), percent, 2)]
        if n < boundary:
            a, b = np.triu_indices(len(first), 1)
            yield mix(first[a] * np.uint64(3) + mix(first[b])), a
        # Sets this small may be linked by one common shingle.
        if 100 * n >= percent * boundary or percent * n <= 100:
            single = first[:_first(n, percent, 1)]
            yield single, np.arange(len(single))

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        keys, ids, sizes, places = zip(*rows)
        lengths = [len(k) for k in keys]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(keys).astype(np.int64)), pa.array(np.repeat(np.array(ids, np.int64), lengths)),
             pa.array(np.repeat(np.array(sizes, np.int32), lengths)), pa.array(np.concatenate(places).astype(np.int32))],
            ["key", "id", "n", "place"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows, held = batch.column("id").to_numpy(), [], 0
            for row, found in _all_shingles(batch.column("text"), size):
                found = np.unique(by_rarity(found, shared.value)) if len(found) else found
                for keys, places in keys_of(found) if len(found) else ():
                    rows.append((keys, ids[row], len(found), places))
                    held += len(keys)
                if held > POSTINGS_AT_ONCE:
                    yield packed(rows)
                    rows, held = [], 0
            if rows:
                yield packed(rows)
    return scan


def _shingles(size: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id")
            sets, at = (found for _, found in _sets(batch.column("text"), size)), 0
            while part := list(islice(sets, 200)):
                ends = np.cumsum([0, *(len(x) for x in part)])
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(at, len(part)),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(part).astype(np.int64)))],
                    ["id", "shingles"])
                at += len(part)
    return scan


def _bits(size: int):
    """Bitmaps of one length, to compare within a join."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id")
            sets, at = (found for _, found in _sets(batch.column("text"), size)), 0
            while part := list(islice(sets, 200)):
                owner = np.repeat(np.arange(len(part)), [len(x) for x in part])
                yield pa.RecordBatch.from_arrays([ids.slice(at, len(part)), bitmaps(np.concatenate(part), owner, len(part), _LONGS)],
                                                 ["id", "bits"])
                at += len(part)
    return scan


def _parities(size: int):
    """Bitmaps that grow with the sets: each bit tells whether an odd number of shingles falls on it."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, maps = [], []
            for _, found in _sets(batch.column("text"), size):
                width = max(64, 1 << (2 * len(found)).bit_length())
                odd = np.bincount((found & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
                sizes.append(len(found))
                maps.append(np.packbits(odd.astype(bool)).view(np.int64))
            if maps:
                ends = np.cumsum([0, *map(len, maps)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(sizes, pa.int32()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(maps)))], ["id", "n", "odd"])
    return scan


# Halving a bitmap of parities by exclusive or gives that of half the width. Sets that may be similar
# differ in width by a factor of two at most. Every differing bit stands for a shingle that one set lacks.
_HALF = "zip_with(slice({0}, 1, size({0}) div 2), slice({0}, size({0}) div 2 + 1, size({0}) div 2), (x, y) -> x ^ y)"
_DIFFERING = ("aggregate(zip_with(if(size(odd_a) > size(odd_b), " + _HALF.format("odd_a") + ", odd_a), if(size(odd_b) > size(odd_a), "
              + _HALF.format("odd_b") + ", odd_b), (x, y) -> bit_count(x ^ y)), 0, (s, x) -> s + coalesce(x, 0))")


def _of_pairs(pairs: DataFrame, texts: DataFrame, scratch: Scratch) -> DataFrame:
    """The texts that occur in pairs, once each."""
    needed = scratch.write(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    return texts.join(broadcast_if_small(needed), "id").dropDuplicates(["id"])


def _verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int, scratch: Scratch) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar enough."""
    pairs = scratch.write(pairs)
    # Most candidates are ruled out by bitmaps, which are far smaller than the sets.
    odd = scratch.write(_of_pairs(pairs, texts, scratch).mapInArrow(_parities(size), "id long, n int, odd array<long>"))
    pairs = scratch.write(pairs.join(odd.toDF("a", "n_a", "odd_a"), "a").join(odd.toDF("b", "n_b", "odd_b"), "b").where(
        f"{100 + percent} * (n_a + n_b - {_DIFFERING}) >= {2 * percent} * (n_a + n_b)").select("a", "b"))
    sets = scratch.write(_of_pairs(pairs, texts, scratch).mapInArrow(_shingles(size), "id long, shingles array<long>"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return scratch.write(pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b").where(
        100 * both >= percent * (F.size("of_a") + F.size("of_b") - both)).select("a", "b"))


def _in_mixed_lists(lists: DataFrame, known: DataFrame, scratch: Scratch) -> DataFrame:
    """The rows of lists whose members are not all connected, with their current components."""
    members = lists.drop("component").join(known, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = members.groupBy("list").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    mixed = scratch.write(mixed.where("low <> high").select("list"))
    return scratch.write(members.join(broadcast_if_small(mixed), "list"))


def similar_components(texts: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(id, component) of the texts linked with another one.

    ``texts`` has a column ``text`` and its ``id``, the same for equal texts only.
    """
    spark = texts.sparkSession
    with Scratch(spark, "jaccard") as scratch:
        counted = scratch.write(texts.mapInArrow(_count_shingles(size), "bucket long, n long")
                                .groupBy("bucket").agg(F.sum("n").alias("n")))
        frequency = rarity(counted.where("bucket >= 0"))
        sizes = {-1 - r.bucket: r.n for r in counted.where("bucket < 0").collect()}
        boundary = choose_boundary(sizes, _list_length(frequency, percent), percent)
        shared = spark.sparkContext.broadcast(octaves(frequency))
        postings = scratch.write(texts.mapInArrow(_postings(size, percent, boundary, shared),
                                                  "key long, id long, n int, place int"))
        # Keys with the same members, such as those of one shared passage, become one list.
        shared_keys = postings.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.bit_xor("id").alias("all"))
        shared_keys = scratch.write(shared_keys.where("low <> high").select("key", F.xxhash64("low", "high", "all").alias("list")))
        lists = scratch.write(postings.join(broadcast_if_small(shared_keys), "key")
                              .groupBy("list", "id", "n").agg(F.min("place").alias("place")))
        # In the list of their first common shingle, two sets share nothing before their places.
        possible = (f"a.list = b.list and a.component <> b.component and 100 * a.n >= {percent} * b.n and 100 * b.n >= {percent} * a.n and "
                    f"{100 + percent} * least(a.n - a.place, b.n - b.place) >= {percent} * (a.n + b.n)")
        pair = F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")
        members, tried, links = lists.withColumn("component", F.col("id")), None, None
        # Each round compares one member of every list with the others, which connects groups of edited copies
        # in linear time. Once rounds connect little, the remaining members of a list are compared with each other.
        for turn in count():
            order = F.xxhash64("id", F.lit(turn)) if turn else F.col("id")
            heads = members.groupBy("list").agg(F.min_by(F.struct("id", "n", "place", "component"), order).alias("head"))
            pairs = heads.select("list", "head.*").alias("a").join(members.alias("b"), F.expr(possible)).select(*pair).distinct()
            pairs = scratch.write(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"))
            found = _verified(pairs, texts, size, percent, scratch)
            tried = pairs if tried is None else tried.unionByName(pairs)
            links = found if links is None else links.unionByName(found)
            known = connected_components(links)
            members = _in_mixed_lists(members, known, scratch)
            ids = scratch.write(members.select("id").distinct())
            if 20 * found.count() <= ids.count():
                break
        # With bitmaps at hand, the join itself drops most pairs.
        bits = scratch.write(texts.join(broadcast_if_small(ids), "id").mapInArrow(_bits(size), "id long, bits array<long>")
                             .dropDuplicates(["id"]))
        members = members.join(broadcast_if_small(bits, 50_000), "id")
        rest = members.alias("a").join(members.alias("b"), F.expr(f"a.id < b.id and {possible}") & may_be_similar(
            F.col("a.bits"), F.col("b.bits"), F.col("a.n") + F.col("b.n"), percent, _LONGS))
        rest = rest.select(*pair).distinct().join(tried, ["a", "b"], "left_anti")
        more = _verified(rest, texts, size, percent, scratch)
        return scratch.write(connected_components(links.unionByName(more)), keep=True)


def _set_sizes(size: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.array([len(found) for _, found in _sets(batch.column("text"), size)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text_id"), counts],
                                             ["id", "text_id", "n_shingles"])
    return scan


def link_similar_texts(documents: DataFrame, id: str = "doc_id", text: str = "text",
                       size: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id) of every document.

    Two documents are linked if their sets of distinct ``size``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; ``component_id`` is the smallest id reachable by links.
    A text of fewer words is one shingle. Null, empty and blank texts have no shingle and no link.
    Repeated rows are linked. Ids are bigint; rows without one only get the component of others.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    keyed = documents.select(F.col(id).cast("bigint").alias("id"), whole.alias("text"),
                             F.xxhash64(whole, F.octet_length(whole)).alias("text_id"))
    components = similar_components(keyed.select(F.col("text_id").alias("id"), "text"), size, percent)
    with Scratch(documents.sparkSession, "jaccard") as scratch:
        sized = scratch.write(keyed.mapInArrow(_set_sizes(size), "id long, text_id long, n_shingles long"))
        sized = scratch.write(sized.join(components.withColumnRenamed("id", "text_id"), "text_id", "left")
                              .withColumn("component", F.coalesce("component", "text_id")))
        lowest = sized.where("n_shingles > 0").groupBy("component").agg(F.min("id").alias("lowest"))
        return scratch.write(sized.join(lowest, "component", "left").select(
            F.col("id").alias(id), "n_shingles",
            F.when(F.col("n_shingles") > 0, F.col("lowest")).otherwise(F.col("id")).alias("component_id")), keep=True)


def keep_one_per_class(documents: DataFrame, id: str = "doc_id", text: str = "text",
                       size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near-duplicates: of each linked class the one with the lowest id stays.

    Links are those of ``link_similar_texts``. Documents without words stay. All columns are kept;
    of rows that repeat both id and text, one stays.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    keyed = documents.withColumns({"_id": F.coalesce(F.col(id).cast("bigint"), F.lit(-(1 << 63))),
                                   "_text_id": F.xxhash64(whole, F.octet_length(whole))})
    texts = keyed.where(whole.rlike(r"[^ \t-\r]")).select(F.col("_text_id").alias("id"), F.col(text).alias("text"))
    components = similar_components(texts, size, percent)
    with Scratch(documents.sparkSession, "jaccard") as scratch:
        rows = scratch.write(keyed.where(whole.rlike(r"[^ \t-\r]")).groupBy("_id", "_text_id").count().join(
            components.withColumnRenamed("id", "_text_id"), "_text_id", "left").withColumn(
            "component", F.coalesce("component", "_text_id")))
        first = rows.groupBy("component").agg(F.min(F.struct("_id", "_text_id")).alias("first"), F.sum("count").alias("all"))
        first = scratch.write(first.where("all > 1"))
        # Rows of classes with one member need no decision.
        decided = scratch.write(rows.join(broadcast_if_small(first), "component").select(
            "_id", "_text_id", (F.struct("_id", "_text_id") == F.col("first")).alias("stays"),
            (F.col("count") > 1).alias("repeated")), keep=True)
    marked = keyed.join(broadcast_if_small(decided), ["_id", "_text_id"], "left").where("coalesce(stays, true)")
    once = marked.where("not coalesce(repeated, false)")
    return once.unionByName(marked.where("repeated").dropDuplicates(["_id", "_text_id"])).select(*documents.columns)
