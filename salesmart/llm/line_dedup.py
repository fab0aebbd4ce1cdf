"""Remove lines that nearly repeat an earlier line of the corpus.

A line is the set of its words. Words are ordered from rare to frequent over the whole corpus;
two lines with a Jaccard similarity of at least the threshold then share one of their first words
(prefix filter). Set sizes (length filter) and the place of the shared word (positional filter)
rule out most other pairs, and the rest are compared word by word.

Whether a line goes only depends on one earlier match. Every line is therefore compared with the
earliest line of each word list first; only lines that this leaves open meet the rest of a list.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import Scratch, broadcast_if_small
from .words import (BUCKETS, bitmaps, bucket_batch, bucket_of, may_be_similar, mix, octaves, ordered_sets, rarity, text_chunks,
                    word_hashes)

_LINES = "doc long, version long, line int, words long, n int, bits array<long>, first array<long>"
_LONGS = 4


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, data, offsets in text_chunks(batch.column("text")):
            counts += np.bincount(bucket_of(word_hashes(data, offsets)[0]), minlength=BUCKETS)
    yield bucket_batch(counts)


def _line_sets(percent: int, shared):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, versions = (batch.column(c).to_numpy() for c in ("doc", "version"))
            for row, data, offsets in text_chunks(batch.column("text")):
                hashes, starts, _, _ = word_hashes(data, offsets)
                if not len(hashes):
                    continue
                begins = np.unique(np.r_[offsets[:-1], np.flatnonzero(data == 10) + 1])
                text = np.searchsorted(offsets, begins, "right") - 1
                number = np.arange(len(begins)) - np.searchsorted(begins, offsets)[text]
                token, line, place, sizes = ordered_sets(
                    hashes, np.searchsorted(begins, starts, "right") - 1, len(begins), shared.value)
                full = np.flatnonzero(sizes)
                words = np.add.reduceat(mix(token), (np.cumsum(sizes) - sizes)[full])
                first = sizes + percent * -sizes // 100 + 1
                keep = place < first[line]
                ends = np.cumsum(np.r_[0, np.bincount(line[keep], minlength=len(begins))[full]])
                rows = row + text[full]
                yield pa.RecordBatch.from_arrays([
                    pa.array(docs[rows]), pa.array(versions[rows]), pa.array(number[full].astype(np.int32)),
                    pa.array(words.astype(np.int64)), pa.array(sizes[full].astype(np.int32)),
                    bitmaps(token, np.searchsorted(full, line), len(full), _LONGS),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(token[keep].astype(np.int64)))],
                    ["doc", "version", "line", "words", "n", "bits", "first"])
    return scan


def _not_ruled_out(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (later, earlier) of line sets whose bitmaps allow the similarity."""
    bits = broadcast_if_small(sets.select("id", "n", "bits"), 200_000)
    for side in ("later", "earlier"):
        pairs = pairs.join(bits.withColumnsRenamed({"id": side, "n": f"n_{side}", "bits": f"bits_{side}"}), side)
    return pairs.where(may_be_similar(F.col("bits_later"), F.col("bits_earlier"), F.col("n_later") + F.col("n_earlier"),
                                      percent, _LONGS)).select("later", "earlier")


def _similar(pairs: DataFrame, sets: DataFrame, texts: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """The ids of later sets in pairs that are similar enough, compared word by word."""
    pairs = scratch.write(pairs)
    needed = pairs.select(F.explode(F.array("later", "earlier")).alias("id")).distinct()
    where = scratch.write(sets.join(broadcast_if_small(scratch.write(needed)), "id").groupBy("doc", "version").agg(
        F.collect_list(F.struct("line", "id")).alias("wanted")))
    split = texts.join(broadcast_if_small(where, 500_000), ["doc", "version"]).select(
        F.split("text", "\n").alias("lines"), F.explode("wanted").alias("wanted"))
    lower = F.translate(F.expr("lines[wanted.line]"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = split.select("wanted.id", F.array_distinct(F.array_remove(F.split(lower, r"[ \t-\r]+"), "")).alias("set"))
    words = scratch.write(words.dropDuplicates(["id"]))
    both = F.size(F.array_intersect("set", "other_set"))
    return scratch.write(pairs.join(words.withColumnRenamed("id", "later"), "later").join(
        words.select(F.col("id").alias("earlier"), F.col("set").alias("other_set")), "earlier").where(
        100 * both >= percent * (F.size("set") + F.size("other_set") - both)).select(F.col("later").alias("id")).distinct())


@F.pandas_udf(T.StringType())
def _without_lines(text: pd.Series, removed: pd.Series) -> pd.Series:
    def cut(data: str, lines) -> str:
        if lines is None:
            return data
        gone = set(lines)
        return "\n".join(x for i, x in enumerate(data.split("\n")) if i not in gone)

    return pd.Series([cut(*pair) for pair in zip(text, removed)], dtype=object)


def remove_similar_lines(documents: DataFrame, id: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """Cut every line whose word set has a similarity of ``percent`` / 100 with an earlier line.

    Earlier means a smaller id, or the same id and a smaller line number; rows without an id come
    first; rows that share an id are ordered by a hash of their text. Earlier lines count whether they stay or not. Lines without words always stay. The text
    column is replaced, ``n_lines_removed`` is added and all other columns are kept. Null texts
    become empty. Rows that repeat both id and text count as one document and lose the same lines.
    """
    spark = documents.sparkSession
    whole = F.coalesce(F.col(text), F.lit(""))
    doc, version = F.coalesce(F.col(id).cast("bigint"), F.lit(-(1 << 63))), F.xxhash64(whole, F.octet_length(whole))
    texts = documents.select(doc.alias("doc"), version.alias("version"), whole.alias("text"))
    with Scratch(spark, "lines") as scratch:
        shared = spark.sparkContext.broadcast(octaves(rarity(
            texts.select("text").mapInArrow(_count_words, "bucket long, n long"))))
        lines = scratch.write(texts.mapInArrow(_line_sets(percent, shared), _LINES))
        # One row per distinct word set; ids follow the order of the sets' first lines.
        sets = lines.groupBy("words").agg(F.min(F.struct("doc", "version", "line", "n", "bits", "first")).alias("one"),
                                          F.count(F.lit(1)).alias("copies"))
        sets = scratch.write(sets.select("words", "copies", "one.*").orderBy("doc", "version", "line")
                             .withColumn("id", F.monotonically_increasing_id()))
        # Folding a bitmap into one number keeps its differences from others at or below the real ones.
        fold = reduce(Column.bitwiseXOR, (F.get("bits", F.lit(i)) for i in range(_LONGS)))
        listed = sets.select("id", "n", fold.alias("fold"), F.posexplode("first").alias("place", "key"))
        # The earliest set of every list that has more than one.
        heads = scratch.write(listed.groupBy("key").agg(
            F.min("id").alias("id"), *(F.min_by(c, "id").alias(c) for c in ("n", "fold", "place")),
            F.count(F.lit(1)).alias("size")).where("size > 1"))
        # In the list of their first common word, two lines share nothing before their places.
        possible = F.expr(
            f"a.key = b.key and b.id < a.id and 100 * a.n >= {percent} * b.n and 100 * b.n >= {percent} * a.n and "
            f"{100 + percent} * least(a.n - a.place, b.n - b.place) >= {percent} * (a.n + b.n)") & may_be_similar(
            F.array("a.fold"), F.array("b.fold"), F.col("a.n") + F.col("b.n"), percent, 1)

        def matches(these: DataFrame, others: DataFrame) -> DataFrame:
            pairs = these.alias("a").join(others.alias("b"), possible).select(
                F.col("a.id").alias("later"), F.col("b.id").alias("earlier")).distinct()
            return _similar(_not_ruled_out(pairs, sets, percent), sets, texts, percent, scratch)

        matched = matches(listed, broadcast_if_small(heads, 1_000_000))
        # What is left are pairs without the earliest set, which only lists of three or more have.
        long_lists = scratch.write(heads.where("size > 2").select("key", F.col("id").alias("head")))
        lists = listed.join(broadcast_if_small(long_lists), "key").where("id <> head").drop("head")
        matched = matched.union(matches(lists.join(broadcast_if_small(matched), "id", "left_anti"), lists))
        firsts = sets.join(matched.withColumn("matched", F.lit(True)), "id", "left").where("copies > 1 or matched")
        firsts = scratch.write(firsts.select("words", "matched", F.struct("doc", "version", "line").alias("at")))
        removed = lines.select("words", F.struct("doc", "version", "line").alias("here")).join(
            broadcast_if_small(firsts), "words").where("matched or at < here")
        removed = scratch.write(removed.groupBy("here.doc", "here.version").agg(
            F.collect_set("here.line").alias("_removed")), keep=True)
    removed = broadcast_if_small(removed.withColumnsRenamed({"doc": "_doc", "version": "_version"}), 500_000)
    joined = documents.withColumns({"_of": doc, "_as": version}).join(
        removed, F.expr("_of = _doc and _as = _version"), "left")
    joined = joined.withColumns({text: _without_lines(whole, "_removed"),
                                 "n_lines_removed": F.coalesce(F.size("_removed"), F.lit(0)).cast("bigint")})
    return joined.drop("_of", "_as", "_doc", "_version", "_removed")
