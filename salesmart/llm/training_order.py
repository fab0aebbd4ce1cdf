"""Write tokenized sequences in a shuffled, reproducible training order.

A keyed Feistel network permutes the numbers 0..N-1 without a table: numbers that leave the range
go through it again until they fall inside (cycle-walking). The result is each sequence's slot.
Shards hold consecutive slots as records of one size, so a reader seeks any step directly and
resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import Scratch, scratch_path
from .vocabulary import encoding, read_ranks
from .words import mix

END_OF_TEXT = 50_256


def permute(numbers: np.ndarray, total: int, key: int, rounds: int = 4) -> np.ndarray:
    """The slots of sequence numbers below ``total``: a permutation chosen by ``key``."""
    half = np.uint64(max(1, -(-max(1, total - 1).bit_length() // 2)))
    low = np.uint64((1 << int(half)) - 1)
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & low
        for i in range(rounds):
            left, right = right, left ^ (mix(right + np.uint64((key * 0x9E3779B97F4A7C15 + i + 1) % (1 << 64))) & low)
        out[walking] = left << half | right
        walking = walking[out[walking] >= total]
    return out.astype(np.int64)


def _pack(length: int, shared):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, number = encoding(shared.value).encode_ordinary, TaskContext.get().partitionId(), 0
        held, first = np.zeros(0, np.uint16), None

        def batch_of(tokens: np.ndarray, ids: list) -> pa.RecordBatch:
            records = pa.Array.from_buffers(pa.binary(2 * length), len(ids), [None, pa.py_buffer(tokens.tobytes())])
            return pa.RecordBatch.from_arrays([
                pa.array(np.full(len(ids), part)), pa.array(np.arange(number, number + len(ids))), pa.array(ids, pa.int64()),
                records.cast(pa.binary())], ["part", "number", "first_doc", "tokens"])

        for batch in batches:
            for row in range(batch.num_rows):
                text, doc = batch.column("text")[row].as_py(), batch.column("doc")[row].as_py()
                first = doc if not len(held) else first
                held = np.concatenate([held, np.array([*encode(text or ""), END_OF_TEXT], np.uint16)])
                if whole := len(held) // length:
                    yield batch_of(held[:whole * length], [first] + [doc] * (whole - 1))
                    number, held, first = number + whole, held[whole * length:], doc
        if len(held):
            yield batch_of(np.pad(held, (0, length - len(held)), constant_values=END_OF_TEXT), [first])
    return scan


def _write_shards(folder: str, length: int, per_shard: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        attempt, shard, file = TaskContext.get().taskAttemptId(), None, None

        def close() -> None:
            # A shard appears under its name when it is whole; a repeated task writes the same bytes.
            if file is not None:
                file.close()
                store.move(f"{root}/.{shard}-{attempt}", f"{root}/shard-{shard:06d}.bin")

        for batch in batches:
            shards = batch.column("slot").to_numpy() // per_shard
            cuts = np.flatnonzero(np.r_[True, shards[1:] != shards[:-1]]) if len(shards) else []
            for begin, end in zip(cuts, [*cuts[1:], len(shards)]):
                if shards[begin] != shard:
                    close()
                    shard = int(shards[begin])
                    file = store.open_output_stream(f"{root}/.{shard}-{attempt}")
                file.write(b"".join(batch.column("tokens").slice(begin, end - begin).to_pylist()))
            yield pa.RecordBatch.from_arrays([
                batch.column("slot"), pa.array(shards), pa.array((batch.column("slot").to_numpy() % per_shard) * 2 * length),
                batch.column("first_doc")], ["slot", "shard", "offset", "first_doc"])
        close()
    return scan


def write_training_order(documents: DataFrame, id: str = "doc_id", text: str = "text", length: int = 512, key: int = 1,
                         per_shard: int = 16_384, folder: str | None = None, ranks: bytes | None = None) -> DataFrame:
    """Write all texts as shuffled sequences of ``length`` token ids (16-bit, little-endian).

    Texts are joined, each closed by an end-of-text id, and cut to sequences; only the last of each
    input partition is padded. Returns the index of the shards: (slot, shard, offset, first_doc),
    the last being the document a sequence begins in. Null and empty texts are a single end-of-text
    id. ``folder`` is a location that all executors share, by default in the checkpoint folder.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(ranks or read_ranks())
    folder = folder or scratch_path(spark, "shards")
    target = spark._jvm.org.apache.hadoop.fs.Path(folder)
    store = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    store.mkdirs(target)
    folder = store.makeQualified(target).toString()
    folder = folder.replace("file:/", "file:///", 1) if not folder.startswith("file:///") else folder
    with Scratch(spark, "sequences") as scratch:
        packed = scratch.write(documents.select(F.col(id).cast("bigint").alias("doc"), F.col(text).alias("text")).mapInArrow(
            _pack(length, shared), "part long, number long, first_doc long, tokens binary"))
        # One row per input partition.
        sizes = packed.groupBy("part").count()
        before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        sizes = scratch.write(sizes.select("part", "count", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")))
        total = sizes.agg(F.sum("count")).first()[0] or 0

        @F.arrow_udf(T.LongType())
        def slot(numbers: pa.Array) -> pa.Array:
            return pa.array(permute(numbers.to_numpy(zero_copy_only=False), total, key))

        placed = packed.join(F.broadcast(sizes), "part").select(slot(F.col("before") + F.col("number")).alias("slot"), "first_doc", "tokens")
        shard = F.expr(f"slot div {per_shard}")
        shards = max(1, -(-total // per_shard))
        return scratch.write(placed.repartition(shards, shard).sortWithinPartitions("slot").mapInArrow(
            _write_shards(folder, length, per_shard), "slot long, shard long, offset long, first_doc long"), keep=True)
