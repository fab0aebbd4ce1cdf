"""Render dialogues once per participant, with that participant as the assistant to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.sequence import assign_surrogate_key

PART = 64


def rotate_perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                        speaker: str = "role", text: str = "text", context: str = "system") -> DataFrame:
    """One training example per dialogue part and participant of the dialogue.

    The participant's turns are rendered as the assistant's, all others as named users', and those
    of ``context`` stay as they are and are nobody's perspective. ``trained`` lists the character
    spans to learn from: the participant's words with their end mark.

    A part holds 64 successive turns, so long dialogues need no large group. Every part is rendered
    for every participant, silent ones included, and starts with all ``context`` turns of the parts
    before it. Its own turns begin at character ``own_start``: joined from there on, parts 0 to
    ``n_parts`` - 1 of a participant are the whole dialogue.

    Exact repeats of a turn count once where its conversation and number are known; other equal turns
    may have been said twice and all stay. Turns that share a number follow by hash. Null texts are empty,
    turns without a number come first, and turns without a speaker are unnamed users. Turns without a
    conversation id form one dialogue.
    """
    rows = turns.select(F.col(conversation).alias("conv"), F.col(turn).cast("bigint").alias("turn"),
                        F.col(speaker).alias("speaker"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    placed = F.col("conv").isNotNull() & F.col("turn").isNotNull()
    rows = rows.where(placed).distinct().unionByName(rows.where(~placed))
    rows = assign_surrogate_key(rows.withColumn("tie", F.xxhash64("speaker", "text")), "number", ["conv", "turn", "tie"])
    line = F.struct("number", "speaker", "text")
    dialogues = rows.groupBy(F.col("conv").alias("_conv")).agg(
        F.min("number").alias("first"), F.ceil(F.count("number") / PART).cast("int").alias("n_parts"),
        F.collect_set(F.when(F.col("speaker") != context, F.col("speaker"))).alias("people"),
        F.sort_array(F.collect_list(F.when(F.col("speaker") == context, line))).alias("rules"))
    same = F.expr("conv <=> _conv")
    parts = rows.join(dialogues.select("_conv", "first"), same).groupBy(
        "conv", F.floor((F.col("number") - F.col("first")) / PART).cast("int").alias("part")).agg(
        F.sort_array(F.collect_list(line)).alias("turns"))
    views = parts.join(dialogues, same).withColumn("participant", F.explode("people"))
    views = views.withColumn("repeated", F.filter("rules", lambda t: t["number"] < F.col("turns")[0]["number"]))

    def rendered(t: Column) -> Column:
        name = F.when(t["speaker"] == F.col("participant"), "assistant").when(t["speaker"] == context, "system").otherwise(
            F.concat(F.lit("user"), F.coalesce(F.concat(F.lit(" name="), t["speaker"]), F.lit(""))))
        return F.struct(F.concat(F.lit("<|start|>"), name, F.lit("\n")).alias("head"), F.concat(t["text"], F.lit("<|end|>")).alias("body"),
                        F.coalesce(t["speaker"] == F.col("participant"), F.lit(False)).alias("own"))

    views = views.withColumn("pieces", F.transform(F.concat("repeated", "turns"), rendered))
    spans = F.expr("""aggregate(pieces,
        named_struct('at', 0, 'spans', cast(array() as array<struct<start:int,end:int>>)),
        (done, p) -> named_struct(
            'at', done.at + length(p.head) + length(p.body) + 1,
            'spans', if(p.own, concat(done.spans, array(named_struct(
                'start', done.at + length(p.head), 'end', done.at + length(p.head) + length(p.body)))), done.spans)),
        done -> done.spans)""")
    own_start = F.expr("aggregate(slice(pieces, 1, size(repeated)), 0, (n, p) -> n + length(p.head) + length(p.body) + 1)")
    return views.select(
        F.col("conv").alias(conversation), "part", "n_parts", "participant",
        F.size("turns").alias("n_turns"), F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit("\n"))), "").alias("example"),
        own_start.alias("own_start"), spans.alias("trained"))
