"""Deduplication operators against brute force on small corpora. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from salesmart.llm.jaccard_join import keep_one_per_class, link_similar_texts
from salesmart.llm.line_dedup import remove_similar_lines
from salesmart.llm.repeats import remove_repeats

SCHEMA = "doc_id long, text string, score string, ids int"


def corpus() -> list[tuple]:
    rng = random.Random(7)
    words = ["the", "of", "to", *(f"w{i}" for i in range(400))]
    rows = []
    for i in range(60):
        text = [" ".join(rng.choice(words) for _ in range(rng.choice([1, 4, 9, 40]))) for _ in range(rng.choice([1, 3, 8]))]
        rows.append((i, "\n".join(text)))
    for i in range(60, 110):
        parts = rng.choice(rows[:60])[1].split(" ")
        for _ in range(rng.choice([0, 1, 1, 2, 6])):
            parts[rng.randrange(len(parts))] = f"new{rng.randrange(9)}"
        rows.append((i, " ".join(parts)))
    rows += [(200, None), (201, ""), (202, " \n\t"), (203, "The it."), (204, "the IT."), (None, rows[5][1]),
             (205, "ab" * 700), (206, "é" * 450), (207, "x" * 399), (208, "x" * 399), (7, rows[7][1])]
    return [(*r, "extra", 1) for r in rows]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def similar(a, b) -> bool:
    both = len(a & b)
    return bool(a and b) and 100 * both >= 80 * (len(a) + len(b) - both)


def test_components(spark):
    rows = corpus()
    words = [words_of(r[1]) for r in rows]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if similar(sets[i], sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    low = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None) for g in set(group)}
    want = Counter((r[0], len(s), low[g] if s else r[0]) for r, s, g in zip(rows, sets, group))
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    assert Counter(tuple(r) for r in link_similar_texts(df).collect()) == want
    kept = keep_one_per_class(df)
    assert kept.columns == df.columns
    empty = sum(not s for s in sets)
    assert kept.count() == len({g for g, s in zip(group, sets) if s}) + empty


def test_lines(spark):
    rows = [r for r in corpus() if r[0] is not None and r[0] != 7]
    earlier, want = [], {}
    for doc, text, *_ in sorted(rows):
        kept = []
        for line in (text or "").split("\n"):
            found = set(words_of(line))
            if not any(similar(found, other) for other in earlier):
                kept.append(line)
            earlier.append(found)
        want[doc] = "\n".join(kept)
    got = remove_similar_lines(spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert {r.doc_id: r.text for r in got.collect()} == want


def test_repeated_bytes(spark):
    rows = corpus()
    long = " ".join(f"t{i}" for i in range(500))
    rows += [(300, long, "", 0), (301, long[:900] + "#" + long[900:], "", 0), (302, "head " + long[100:1400], "", 0)]
    data = [(r[1] or "").encode() for r in rows]
    seen = Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    want = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - 399):
            if seen[d[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        want.append(bytes(b for b, g in zip(d, gone) if not g))
    got = remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert Counter((r.doc_id, bytes(r.kept)) for r in got) == Counter((r[0], w) for r, w in zip(rows, want))


@pytest.mark.parametrize("operator", [link_similar_texts, keep_one_per_class, remove_similar_lines, remove_repeats])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_common_shingle_links_small_sets(spark):
    texts = [(1, "a b c d e"), (2, "a b c d e f"), (3, " ".join(f"w{i}" for i in range(60)))]
    found = link_similar_texts(spark.createDataFrame(texts, "doc_id long, text string"), percent=50).collect()
    assert {r.doc_id: r.component_id for r in found} == {1: 1, 2: 1, 3: 3}
