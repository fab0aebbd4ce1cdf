"""Published queries over the text tables of a folder, one function of (spark, source_dir) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (byte_pairs, chat, decontaminate, jaccard_join, licenses, line_dedup, quality, repeats,
               token_counts, training_order, whitening)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate classes: documents connected by a shingle similarity of 0.8 or more."""
    return jaccard_join.link_similar_texts(_table(spark, source_dir, "documents"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What remains of each document once passages of 400 bytes that occur elsewhere are cut."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return repeats.remove_repeats(documents).select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without the lines that nearly repeat an earlier one."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_similar_lines(documents).select("doc_id", "n_lines_removed", "text")


def token_length_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents per encoded length, with the corpus totals for a context limit of that length."""
    documents = _table(spark, source_dir, "documents").select("text")
    return token_counts.length_histogram(token_counts.token_lengths(documents))


def text_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of each document by the labels of similar ones; a fifth of the ids is never learnt from."""
    documents, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = quality.score_quality(documents.select("doc_id", "text"), labels.where(~held_out))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= quality.ACCEPT).cast("int").alias("predicted"))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test items found in documents, edited copies included, with the place and an alignment score."""
    return decontaminate.find_contamination(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def chat_perspectives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every conversation rendered once for each participant as the assistant."""
    return chat.rotate_perspectives(_table(spark, source_dir, "conversations"))


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    decoded = byte_pairs.decode_ids(byte_pairs.encode_texts(documents))
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def training_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the corpus as shuffled token shards and return their index."""
    return training_order.write_training_order(_table(spark, source_dir, "documents"))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding along the eight leading components of all embeddings, one row per component.

    ``deviation`` is null where it exceeds a long; ``deviation_exact`` always holds it.
    """
    rows = whitening.whiten(_table(spark, source_dir, "embeddings"), "embedding", 8)
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part")
    return rows.select("vec_id", "n", "deviation", "identity_error", parts).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", F.col("deviation").try_cast("bigint").alias("deviation"),
        "part.whitened", "part.explained", "identity_error", F.col("deviation").alias("deviation_exact"))


def license_mentions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licenses that each document names or whose notice it holds."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text")
    return licenses.scan_licenses(documents).select("doc_id", "n_words", "n_base", "first_word", "last_word",
                                                    "base_labels", "labels", "score")
