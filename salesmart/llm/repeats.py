"""Find and remove byte strings that occur more than once in a corpus.

A window is any run of ``window`` bytes of one text. Repeated windows are the groups of equal
suffixes when suffixes are sorted through ``window`` bytes only, so the sort goes by
most-significant-digit passes and stops at that depth:

1. Suffixes enter at anchors, positions whose hash is the smallest among the ``SPREAD`` that
   could follow a window's start. Equal windows have their anchor at the same place, so each
   window is compared under exactly one anchor, about one per hundred bytes.
2. A pass compares ranges of neighbouring windows. Bytes shared by the whole range (its core)
   that occur once rule out every window of it. If all bytes spanned by the range (its hull)
   occur again, every window of it is repeated. Only the other ranges are split for the next pass.
3. The last pass has one window per range, so its groups are exact.

Counts are pre-aggregated, so a passage shared by a third of all texts costs one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import Scratch, broadcast_if_small
from .words import mix, powers, running_hash, text_chunks

SPREAD = 256
_SLICE_BITS = 20
_RANGE = "key long, x long, lo long, hi long, open boolean, core long, hull long"


def _anchors(hashes: np.ndarray) -> np.ndarray:
    """For each start, the leftmost position of the smallest hash among the next SPREAD ones."""
    size, out = 1 << _SLICE_BITS, []
    low = np.uint64(size - 1)
    for at in range(0, max(0, len(hashes) - SPREAD + 1), size - SPREAD + 1):
        part = hashes[at:at + size]
        best = (part & ~low) | np.arange(len(part), dtype=np.uint64)
        step = 1
        while step < SPREAD:
            best = np.minimum(best[:-step], best[step:])
            step *= 2
        out.append((best & low).astype(np.int64) + at)
    return np.concatenate(out) if out else np.zeros(0, np.int64)


def _range_batch(keys, total, down, begin, end, x, lo, hi, opened, size, window) -> pa.RecordBatch:
    """Hash core and hull of the ranges of ``size`` window starts from x, in texts [begin, end)."""
    left, right = np.maximum(x, begin), np.minimum(x + size - 1 + window, end)
    hull = mix((total[right] - total[left]) * down[left] + (right - left).astype(np.uint64))
    # A hull that reaches over the text's edge can only equal that of a copy of the same text.
    cut = right - left < size - 1 + window
    hull[cut] = mix(hull[cut] ^ keys[cut].astype(np.uint64) ^ mix((x - begin)[cut].astype(np.uint64)))
    left, right = np.maximum(x + size - 1, begin), np.minimum(x + window, end)
    core = mix((total[right] - total[left]) * down[left] + np.uint64(size))
    columns = [keys, x - begin, lo - begin, hi - begin, opened, core.astype(np.int64), hull.astype(np.int64)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in _RANGE.split(", ")])


def _first_ranges(window: int, size: int):
    gram = window - SPREAD + 1

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            for row, data, offsets in text_chunks(batch.column("text")):
                if len(data) < window:
                    continue
                total, down = running_hash(data), powers(len(data) + 1)[1]
                anchor = _anchors(mix((total[gram:] - total[:-gram]) * down[:len(data) - gram + 1]))
                start = np.arange(len(anchor))
                text = np.searchsorted(offsets, start, "right") - 1
                whole = start + window <= offsets[text + 1]
                start, anchor, text = start[whole], anchor[whole], text[whole]
                if not len(start):
                    continue
                head = np.flatnonzero(np.r_[True, (np.diff(anchor) != 0) | (np.diff(text) != 0)])
                lo, hi = start[head], start[np.r_[head[1:], len(start)] - 1]
                anchor, text = anchor[head], text[head]
                first, last = (anchor - hi) // size, (anchor - lo) // size
                n = last - first + 1
                step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                at = np.repeat(np.arange(len(n)), n)
                x = anchor[at] - (first[at] + step) * size - size + 1
                text = text[at]
                yield _range_batch(keys[row + text], total, down, offsets[text], offsets[text + 1], x, lo[at],
                                   hi[at], np.ones(len(x), bool), size, window)
    return scan


def _split_ranges(window: int, parent: int, size: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = batch.column("ranges")
            for i in range(batch.num_rows):
                data = np.frombuffer(batch.column("text")[i].as_py().encode(), np.uint8)
                part = ranges[i].values
                x, lo, hi, opened = (part.field(k).to_numpy(zero_copy_only=False) for k in range(4))
                step = np.tile(np.arange(0, parent, size), len(x))
                x, lo, hi, opened = (np.repeat(c, parent // size) for c in (x, lo, hi, opened))
                x = x + step
                own = (x <= hi) & (x + size > lo)
                x, lo, hi, opened = x[own], lo[own], hi[own], opened[own]
                if len(x):
                    keys = np.full(len(x), batch.column("key")[i].as_py(), np.int64)
                    edge = np.zeros(len(x), np.int64)
                    yield _range_batch(keys, running_hash(data), powers(len(data) + 1)[1], edge, edge + len(data),
                                       x, lo, hi, opened, size, window)
    return scan


def repeated_spans(texts: DataFrame, window: int = 400) -> DataFrame:
    """The repeated bytes of each distinct text: (key, spans), spans as (start, end) in order.

    ``texts`` has a column ``text`` and its ``key``, the same for equal texts only. Texts
    without a repeated window have no row. ``window`` must exceed 256 bytes.
    """
    if window <= SPREAD:
        raise ValueError(f"window must exceed {SPREAD} bytes")
    spark = texts.sparkSession
    texts = texts.select("key", "text").where(F.octet_length("text") >= window)
    with Scratch(spark, "repeats") as scratch:
        found, sizes = [], (64, 8, 1)
        ranges = scratch.write(texts.mapInArrow(_first_ranges(window, sizes[0]), _RANGE))
        for size, finer in zip(sizes, (*sizes[1:], None)):
            # Joining written tables lets Spark broadcast the keys or split a frequent one.
            twice = scratch.write(ranges.groupBy("core").count().where("count > 1").select("core"))
            live = scratch.write(ranges.join(broadcast_if_small(twice), "core"))
            hulls = scratch.write(live.groupBy("core", "hull").agg(
                F.count(F.lit(1)).alias("n"), F.max("open").alias("open"),
                F.min(F.struct("key", "x", "lo", "hi")).alias("one")))
            again = broadcast_if_small(hulls.where("n > 1 and open").select("core", "hull"))
            found.append(scratch.write(live.where("open").join(again, ["core", "hull"]).select(
                "key", F.greatest("x", F.lit(0)).alias("start"), (F.col("x") + size - 1 + window).alias("end"))))
            if finer is None:
                break
            # Windows of an undecided range may equal some of a decided one: one range of each
            # repeated hull goes on as a partner.
            undecided = hulls.where("n = 1 and open").select("core").distinct()
            left = hulls.join(undecided, "core").select("one.*", F.expr("n = 1 and open").alias("open"))
            left = scratch.write(left.groupBy("key").agg(F.collect_list(F.struct("x", "lo", "hi", "open")).alias("ranges")))
            ranges = scratch.write(texts.join(broadcast_if_small(left, 500_000), "key")
                                   .mapInArrow(_split_ranges(window, size, finer), _RANGE))
        spans = found[0].unionByName(found[1]).unionByName(found[2]).distinct()
        return scratch.write(_merged(spans), keep=True)


def _merged(spans: DataFrame) -> DataFrame:
    """(key, spans) with overlapping and touching spans (key, start, end) joined, in order."""
    along = Window.partitionBy("key").orderBy("start", "end")
    reached = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("start") > reached, F.lit(True)).cast("long")
    runs = spans.withColumn("apart", apart).withColumn("run", F.sum("apart").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    runs = runs.groupBy("key", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    # A text holds a bounded number of spans, so one text's spans fit a task.
    return runs.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))


@F.arrow_udf(T.BinaryType())
def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without their spans, one text in Python at a time."""
    ends = np.cumsum(pc.fill_null(pc.list_value_length(spans), 0).to_numpy(zero_copy_only=False))
    parts = spans.flatten()
    start, end = (parts.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))

    def cut(i: int) -> bytes:
        data, at, kept = texts[i].as_py().encode(), 0, []
        for j in range(ends[i - 1] if i else 0, ends[i]):
            kept.append(data[at:start[j]])
            at = end[j]
        return b"".join([*kept, data[at:]])

    return pa.array((cut(i) for i in range(len(texts))), pa.binary())


def remove_repeats(documents: DataFrame, text: str = "text", window: int = 400) -> DataFrame:
    """Add ``removed_spans`` and ``kept`` (the remaining bytes) to every document.

    A byte goes if a run of ``window`` bytes that covers it starts anywhere else too, in the
    same text or another one. Spans are judged on the input and may cut through a character.
    Null texts count as empty, texts shorter than the window stay whole, repeated rows are
    each other's copies, and all other columns are kept.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    key = F.xxhash64(whole, F.octet_length(whole))
    spans = repeated_spans(documents.select(key.alias("key"), whole.alias("text")), window)
    spans = broadcast_if_small(spans.select(F.col("key").alias("_repeat_key"), F.expr(
        "transform(spans, s -> struct(s.start as start, s.end as end))").alias("removed_spans")), 500_000)
    joined = documents.drop("removed_spans", "kept").withColumn("_key", key).join(
        spans, F.col("_key") == F.col("_repeat_key"), "left").drop("_key", "_repeat_key")
    length = F.octet_length(whole)
    clipped = F.transform("removed_spans", lambda s: F.struct(s["start"].alias("start"), F.least(s["end"], length).alias("end")))
    joined = joined.withColumn("removed_spans", F.coalesce(clipped, F.expr("cast(array() as array<struct<start:long,end:long>>)")))
    return joined.withColumn("kept", _without(whole, "removed_spans"))
