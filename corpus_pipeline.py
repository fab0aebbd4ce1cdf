"""Prepare a document table for language-model training, stage by stage.

Each stage takes (spark, docs, source_dir) and works on all documents that the one before it kept.
``run`` writes every stage's result to the shared checkpoint folder and reads it back, so a lost
executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import byte_pairs, decontaminate, jaccard_join, line_dedup, quality
from salesmart.session import Scratch


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents whose most similar labelled texts are of low quality."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return quality.score_quality(docs, labels).where(F.col("score") >= quality.ACCEPT).select(*docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut lines that nearly repeat an earlier one; documents of nothing else go."""
    cut = line_dedup.remove_similar_lines(docs).where((F.col("n_lines_removed") == 0) | F.col("text").rlike(r"[^ \t-\r]"))
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return jaccard_join.keep_one_per_class(docs)


def drop_test_items(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that contain items of the test set."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every text that is left."""
    return byte_pairs.encode_texts(docs).select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", cut_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_test_items),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the token ids of what is kept."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    with Scratch(spark, "pipeline") as scratch:
        for number, (_, stage) in enumerate(STAGES, 1):
            docs = scratch.write(stage(spark, docs, source_dir), keep=number == len(STAGES))
    return docs
