"""Fingerprints of texts from the words that follow common words.

Very common words (anchors) are spread evenly over natural prose and rare in menus and lists. Each
anchor and the next three content words make one signature; a text's fingerprint is its set of
signatures. Where no common word stands, as in tables and in other languages, every word is an anchor,
so that the signatures cover any text. Everything here is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Common words of English, German, French and Spanish.
ANCHORS = """
a an and are as at be by for from has he in is it of on or that the this to was were will with
als auch auf aus bei das dem den der des die ein eine einer es für im ist mit nicht sich sie und von zu
au aux avec ce dans de des du elle en est et il la le les ne pas plus pour que qui se son sur un une
al como con del el es la las lo los no para por se su sus un una y
""".split()
_MARK = "\u0001"
# Words after an anchor from which on every word is one, up to the next common word.
GAP = 8
ROWS_PER_RANGE = 1500


def signatures(text: Column) -> Column:
    """The sorted distinct signatures of a text.

    All words before the first common word, and those more than ``GAP`` words behind one, are anchors
    themselves. Texts without words, null included, have none.
    """
    anchors = "|".join(sorted(set(ANCHORS)))
    marked = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))),
                              rf"(?<![\p{{L}}\p{{N}}])({anchors})(?:[^\p{{L}}\p{{N}}]+|$)", f"$1{_MARK}")
    # \G goes on where the last match ended, so each further word of a stretch is marked in turn.
    word = rf"[\p{{L}}\p{{N}}]++[^\p{{L}}\p{{N}}{_MARK}]++"
    covered = F.regexp_replace(F.regexp_replace(marked, r"^[^\p{L}\p{N}]+", ""),
                               rf"(?:\G|{_MARK}(?:{word}){{{GAP - 1}}}){word}(?=[\p{{L}}\p{{N}}]++(?!{_MARK}))", f"$0{_MARK}")
    words = F.array_remove(F.split(F.concat(F.lit(_MARK), covered),
                                   rf"[^\p{{L}}\p{{N}}{_MARK}]+"), "")

    def content(word: Column) -> Column:
        return F.substring_index(word, _MARK, -1)

    # Binding the words to a one-element array computes them once for all places.
    chains = F.flatten(F.transform(F.array(words), lambda all_: F.transform(all_, lambda word, i: F.when(
        word.contains(_MARK) & (word != _MARK),
        F.pmod(F.xxhash64(word, content(F.get(all_, i + 1)), content(F.get(all_, i + 2))), F.lit(1 << 40))))))
    return F.array_sort(F.array_distinct(F.array_compact(chains)))


def fingerprint(found: Column) -> Column:
    """Signatures as one string."""
    return F.array_join(F.transform(found, F.hex), " ")


def length_class(found: Column, least: float) -> Column:
    """Sets of equal or neighbouring classes may reach the similarity ``least``; others cannot."""
    return F.floor(F.log(F.greatest(F.size(found), F.lit(1)).cast("double")) / F.log(F.lit(1 / least)))


def likeness(a: Column, b: Column, least: float = 0.05) -> Column:
    """Jaccard similarity of two signature sets.

    Sets whose sizes alone keep it below ``least`` are not compared and give 0. Two empty sets are
    equal.
    """
    both = F.size(F.array_intersect(a, b))
    return (F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0)
            .when(F.abs(length_class(a, least) - length_class(b, least)) > 1, 0.0)
            .when(F.least(F.size(a), F.size(b)) < least * F.greatest(F.size(a), F.size(b)), 0.0)
            .otherwise(both / (F.size(a) + F.size(b) - both)))


def _range_of(id: Column, bounds: list[int]) -> Column:
    """How many of the sorted bounds are not above the id, found in two steps."""
    if not bounds:
        return F.lit(0)
    step = max(1, int(len(bounds) ** 0.5))
    groups = [bounds[i:i + step] for i in range(0, len(bounds), step)]
    firsts = F.array(*[F.lit(g[0]) for g in groups])
    group = F.size(F.filter(firsts, lambda b: b <= id)) - 1
    inside = F.get(F.array(*[F.array(*map(F.lit, g)) for g in groups]), group)
    return F.when(group < 0, 0).otherwise(group * step + F.size(F.filter(inside, lambda b: b <= id)))


def with_following(documents: DataFrame, id: str, text: str) -> tuple[DataFrame, Window]:
    """Add ``following``, the text of the next lower id (of the highest one after the lowest).

    Ids are cut into ranges, and the first row of each range is also put behind the range before it,
    so every range is complete in itself. Rows that share an id are ordered by text. Also returns
    the window over which further columns can follow; ``ghost`` marks the added rows.
    """
    key = F.coalesce(F.col(id).cast("bigint"), F.lit(-(1 << 63)))
    keyed = documents.withColumn("_key", key)
    ranges = min(10_000, documents.count() // ROWS_PER_RANGE)
    cuts = documents.where(F.col(id).isNotNull()).approxQuantile(id, [i / ranges for i in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    keyed = keyed.withColumn("_range", _range_of(F.col("_key"), sorted({int(c) for c in cuts})).cast("int"))
    # One row per range.
    heads = keyed.groupBy("_range").agg(F.max("_key").alias("_head"))
    above, everything = Window.orderBy("_range"), Window.partitionBy()
    heads = heads.select("_range", "_head", F.coalesce(F.lead("_range").over(above), F.min("_range").over(everything)).alias("_before"))
    copies = keyed.join(F.broadcast(heads), "_range").withColumn("_copy", F.explode(F.when(
        F.col("_key") == F.col("_head"), F.array(F.struct(F.col("_range").alias("at"), F.lit(False).alias("ghost")),
                                                 F.struct(F.col("_before").alias("at"), F.lit(True).alias("ghost")))).otherwise(
        F.array(F.struct(F.col("_range").alias("at"), F.lit(False).alias("ghost"))))))
    copies = copies.select(*documents.columns, "_key", F.col("_copy.at").alias("_at"), F.col("_copy.ghost").alias("ghost"))
    order = Window.partitionBy("_at").orderBy("ghost", F.desc("_key"), F.desc(text))
    return copies.withColumn("following", F.lead(text).over(order)), order
