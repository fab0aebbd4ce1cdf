"""License phrases equal a plain search; edited notices are found. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

from salesmart.llm.license_notices import NOTICES, PHRASES
from salesmart.llm.licenses import scan_licenses


def _plain(text: str | None) -> tuple:
    lower = (text or "").translate({i: i + 32 for i in range(65, 91)})
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = sorted((i, label) for label, phrase in PHRASES for i in range(len(words))
                    if words[i:i + len(phrase.split())] == phrase.split())
    starts = [i for i, _ in places] or [None]
    return len(words), len(places), starts[0], starts[-1], ",".join(sorted({label for _, label in places}))


def test_phrases_equal_plain_search(spark):
    rng = random.Random(4)
    parts = ["GNU", "General", "public", "license", "Apache", "CC", "by", "MIT", "the", "é", "3.0", "of", "ÄPFEL", "K"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "-", "\n", "  ", ", ", "_"]) for _ in range(rng.choice([1, 3, 40, 400])))
             for _ in range(300)]
    texts += [None, "", "  -- ", "mit license", "MIT LICENSE" * 2, "mit", "cc by " * 5000] + ["cc by-sa, mit license"] * 50
    rows = [(i if i % 9 else None, text, "own") for i, text in enumerate(texts)]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, labels string")).collect()
    found = [(r.text or "", r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got]
    assert sorted(map(str, found)) == sorted(str((t or "", *_plain(t))) for t in texts)
    for row in got:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert row.score == (1 if row.n_base else 0)


def test_edited_notices(spark):
    rng, rows = random.Random(5), []
    for i, (label, notice) in enumerate(NOTICES):
        words = notice.split()
        edited = list(words)
        edited.insert(len(words) // 2, "really")
        edited[len(words) // 4] = "other"
        filler = ["lorem"] * rng.randrange(300)
        rows += [(10 * i, label, " ".join([*filler, *words, *filler])), (10 * i + 1, label, " ".join([*filler, *edited]))]
        rows.append((10 * i + 2, "", " ".join(rng.sample(words, len(words)))))
        rows.append((10 * i + 3, "", " ".join(words[:len(words) // 3])))
    for row in scan_licenses(spark.createDataFrame(rows, "doc_id long, wanted string, text string")).collect():
        assert row.wanted in row.labels.split(",") or row.wanted == "", row
        own = set(row.labels.split(",")) - set(row.base_labels.split(",")) - {""}
        assert row.wanted or not own, row
        assert 0 <= row.score <= 1 and (row.score == 1 or row.doc_id % 10)


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []
