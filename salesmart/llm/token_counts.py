"""Token totals of a corpus for every context limit, from one exact histogram of text lengths."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import Scratch
from .vocabulary import encoding, read_ranks

BLOCK = 1024


def token_lengths(documents: DataFrame, text: str = "text", ranks: bytes | None = None) -> DataFrame:
    """Add ``n_tokens``, the encoded length of the whole text; null and empty texts have 0."""
    shared = documents.sparkSession.sparkContext.broadcast(ranks or read_ranks())

    @F.arrow_udf(T.LongType())
    def count(texts: pa.Array) -> pa.Array:
        encode = encoding(shared.value).encode_ordinary
        return pa.array([len(encode(x.as_py() or "")) for x in texts], pa.int64())

    return documents.withColumn("n_tokens", count(F.col(text)))


def length_histogram(lengths: DataFrame, length: str = "n_tokens") -> DataFrame:
    """One row per occurring length with the answers for a context limit of that length.

    ``n_documents`` have exactly this length; ``n_longer`` and ``tokens_longer`` are suffix sums
    over greater lengths; ``quantile`` is the share of documents that fit the limit;
    ``tokens_truncated`` is the corpus total when every text is cut to the limit. Limits between
    two lengths are answered by ``totals_at``. Lengths are summed within blocks of neighbouring
    lengths and then over blocks, so no task sees more than one block or one row per block.
    """
    counts = lengths.where(F.col(length).isNotNull()).groupBy(F.col(length).cast("bigint").alias("n_tokens")).agg(
        F.count(F.lit(1)).alias("n_documents"))
    # Written once: two aggregates read the counts, and each would encode every text again.
    counts = Scratch(lengths.sparkSession, "lengths").write(counts, keep=True)
    counts = counts.withColumns({"block": F.expr(f"n_tokens div {BLOCK}"), "tokens": F.expr("n_tokens * n_documents")})
    blocks = counts.groupBy("block").agg(F.sum("n_documents").alias("in_block"), F.sum("tokens").alias("tokens_in_block"))
    after = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = blocks.select("block", F.coalesce(F.sum("in_block").over(after), F.lit(0)).alias("docs_after"),
                           F.coalesce(F.sum("tokens_in_block").over(after), F.lit(0)).alias("tokens_after"),
                           F.sum("in_block").over(everything).alias("all_documents"),
                           F.sum("tokens_in_block").over(everything).alias("all_tokens"))
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    n_longer = F.coalesce(F.sum("n_documents").over(longer), F.lit(0)) + F.col("docs_after")
    tokens_longer = F.coalesce(F.sum("tokens").over(longer), F.lit(0)) + F.col("tokens_after")
    rows = counts.join(blocks, "block").withColumns({"n_longer": n_longer, "tokens_longer": tokens_longer})
    return rows.select(
        "n_tokens", "n_documents", "n_longer", "tokens_longer",
        ((F.col("all_documents") - F.col("n_longer")) / F.col("all_documents")).alias("quantile"),
        (F.col("all_tokens") - F.col("tokens_longer") + F.col("n_tokens") * F.col("n_longer")).alias("tokens_truncated"),
        "all_documents", "all_tokens")


def totals_at(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """(context_limit, n_longer, tokens_truncated) for any limits, from the histogram alone."""
    wanted = histogram.sparkSession.createDataFrame([(int(x),) for x in limits], "context_limit bigint")
    over = F.col("n_tokens") > F.col("context_limit")
    return histogram.crossJoin(F.broadcast(wanted)).groupBy("context_limit").agg(
        F.sum(F.when(over, F.col("n_documents")).otherwise(0)).alias("n_longer"),
        F.sum(F.least("n_tokens", "context_limit") * F.col("n_documents")).alias("tokens_truncated"))
