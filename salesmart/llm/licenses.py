"""Find license notices in texts, edited ones included.

Every run of words of a text is looked up among the runs of known notices. A hit votes for a
diagonal: its place in the text minus its place in the notice. An unchanged notice puts all votes on
one diagonal; each inserted or lost word moves the rest to a neighbouring one, so neighbouring
diagonals are merged before the span is verified. Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import Scratch, broadcast_if_small
from .license_notices import NOTICES, PHRASES

RUN = 3             # words that a vote needs in a row; shorter phrases vote as a whole
SHIFT = 8           # words by which neighbouring diagonals of one notice may differ
COVERED = 0.6       # share of a notice's words that its span must hold
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_KIND = ("key", "template", "label", "phrase", "length")


def words(text: Column) -> Column:
    """The words of a text: runs of ASCII letters, digits and all other characters beyond ASCII."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _SEPARATORS), "")


def _runs(texts: DataFrame, *names: str) -> DataFrame:
    """Every word of a text with its position ``at`` and the words that follow it."""
    rest = [F.slice("words", F.lit(i + 1), F.greatest(F.size("words") - i, F.lit(0))).alias(f"w{i}") for i in range(RUN)]
    lists = texts.select(*names, *rest)
    return lists.select(*names, F.posexplode(F.arrays_zip(*(f"w{i}" for i in range(RUN)))).alias("at", "run")).select(
        *names, "at", "run.*")


def _templates(spark, phrases: list[tuple[str, str]], notices: list[tuple[str, str]]) -> DataFrame:
    """The runs of all phrases and notices; their number is that of the words in the two lists."""
    rows = [F.struct(F.lit(i).alias("template"), F.lit(label).alias("label"), F.lit(i < len(phrases)).alias("phrase"),
                     words(F.lit(text)).alias("words")) for i, (label, text) in enumerate([*phrases, *notices])]
    texts = spark.range(1).select(F.inline(F.array(*rows))).withColumn("length", F.size("words"))
    runs = _runs(texts, "template", "label", "phrase", "length")
    return runs.where(F.col("at") <= F.greatest(F.col("length") - RUN, F.lit(0))).select(
        "template", "label", "phrase", "length", F.col("at").alias("place"), F.xxhash64("w0", "w1").alias("start"),
        *(F.col(f"w{i}").alias(f"t{i}") for i in range(RUN)))


def _votes(texts: DataFrame, phrases: list[tuple[str, str]], notices: list[tuple[str, str]]) -> DataFrame:
    """Every run that ``texts`` (key, words) share with a phrase or notice, with its diagonal.

    Rows with equal keys must have equal words; they vote once.
    """
    runs = _runs(texts, "key").withColumn("start", F.xxhash64("w0", "w1"))
    # A phrase shorter than a run has no further words to compare.
    same = reduce(and_, (F.col(f"t{i}").isNull() | (F.col(f"w{i}") == F.col(f"t{i}")) for i in range(RUN)))
    hits = runs.join(F.broadcast(_templates(texts.sparkSession, phrases, notices)), "start").where(same)
    return hits.select(*_KIND, (F.col("at") - F.col("place")).alias("diagonal"), "place").distinct()


def _places(votes: DataFrame) -> DataFrame:
    """Phrases and verified notices: (key, label, phrase, first word, covered share of the words)."""
    whole = votes.where("phrase").groupBy(*_KIND, "diagonal").count().where(
        F.col("count") == F.greatest(F.col("length") - RUN + 1, F.lit(1)))
    exact = whole.select("key", "label", "phrase", F.col("diagonal").alias("first"), F.lit(1.0).alias("covered"))

    along = Window.partitionBy("key", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > SHIFT, F.lit(True)).cast("int")
    merged = votes.where("not phrase").withColumn("apart", apart).withColumn("span", F.sum("apart").over(
        along.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    word = F.explode(F.sequence("place", F.col("place") + RUN - 1)).alias("word")
    found = merged.select(*_KIND, "span", "diagonal", word).groupBy(*_KIND, "span").agg(
        F.min(F.col("diagonal") + F.col("word")).alias("first"), F.max(F.col("diagonal") + F.col("word")).alias("last"),
        (F.count_distinct("word") / F.col("length")).alias("covered"))
    verified = found.where((F.col("covered") >= COVERED) & (F.col("last") - F.col("first") < 2 * F.col("length")))
    return exact.unionByName(verified.select(*exact.columns))


def scan_licenses(documents: DataFrame, text: str = "text", phrases: list = PHRASES, notices: list = NOTICES) -> DataFrame:
    """Add the licenses that each text names or whose notice it holds.

    New columns: ``n_words``; ``n_base``, ``first_word`` and ``last_word`` (number of phrases and the
    first word of the first and last one, from 0, null without any); ``base_labels`` (from phrases)
    and ``labels`` (notices too), both sorted and joined by commas; ``score``, the largest share of a
    phrase or notice found, 0 without any. Input columns of these names are replaced. Null texts
    count as empty, and repeated rows each get their own result.
    """
    added = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    whole = F.coalesce(F.col(text), F.lit(""))
    key = F.xxhash64(whole, F.octet_length(whole))
    phrase = F.col("phrase")
    with Scratch(documents.sparkSession, "licenses") as scratch:
        texts = documents.select(key.alias("key"), words(F.col(text)).alias("words"))
        votes = scratch.write(_votes(texts, phrases, notices))
        found = scratch.write(_places(votes).groupBy(F.col("key").alias("_license_key")).agg(
            F.count_if(phrase).alias("n_base"), F.min(F.when(phrase, F.col("first"))).cast("long").alias("first_word"),
            F.max(F.when(phrase, F.col("first"))).cast("long").alias("last_word"),
            F.array_join(F.sort_array(F.collect_set(F.when(phrase, F.col("label")))), ",").alias("base_labels"),
            F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"), F.max("covered").alias("score")), keep=True)
    rows = documents.select(*(c for c in documents.columns if c not in added or c == text), key.alias("_text_key"),
                            F.size(words(F.col(text))).cast("long").alias("n_words"))
    joined = rows.join(broadcast_if_small(found), F.col("_text_key") == F.col("_license_key"), "left")
    return joined.drop("_text_key", "_license_key").fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
