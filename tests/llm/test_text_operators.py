"""Tokens, quality, test items, chat views, shards and fingerprints. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import fingerprints, jobs
from salesmart.llm.byte_pairs import decode_ids, encode_texts, encoder
from salesmart.llm.chat import rotate_perspectives
from salesmart.llm.decontaminate import align, find_contamination, remove_contaminated
from salesmart.llm.quality import score_quality
from salesmart.llm.token_counts import length_histogram, token_lengths, totals_at
from salesmart.llm.training_order import END_OF_TEXT, permute, write_training_order
from salesmart.llm.vocabulary import encoding, read_ranks

TEXTS = [(1, None), (2, ""), (3, "  \n x é 日本語"), (4, "don't we'll"), (5, "a" * 2000), (6, "the end " * 700),
         (None, "no id 123"), (4, "don't we'll")]


@pytest.fixture()
def texts(spark):
    return spark.createDataFrame(TEXTS, "doc_id long, text string")


def test_encoding_round_trip(texts):
    tokenizer = encoding(read_ranks())
    for row in decode_ids(encode_texts(texts)).collect():
        assert list(row.ids) == tokenizer.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_pieces_of_many_bytes():
    rng, tokenizer = random.Random(5), encoding(read_ranks())
    letters = "".join(rng.choices("etaoinshrdlu", k=40_000))
    words = "".join(rng.choices(["straw", "berry", "token", "cabinet", "lantern", "wolves", "harvest"], k=12_000))
    for text in (letters, words, " " * 70_000, "=-" * 35_000, "日本語" * 8_000):
        assert encoder(read_ranks()).encode([text])[0].as_py() == tokenizer.encode_ordinary(text)


def test_length_histogram(texts):
    lengths = [r.n_tokens for r in token_lengths(texts).collect()]
    table = length_histogram(token_lengths(texts)).collect()
    for row in table:
        assert row.n_documents == lengths.count(row.n_tokens)
        assert row.n_longer == sum(x > row.n_tokens for x in lengths)
        assert row.tokens_truncated == sum(min(x, row.n_tokens) for x in lengths)
    between = totals_at(length_histogram(token_lengths(texts)), [5]).first()
    assert between.tokens_truncated == sum(min(x, 5) for x in lengths)


def test_quality_on_held_out_texts(spark, sf_medium):
    labels = spark.read.parquet(f"{sf_medium}/labels.parquet")
    rows = jobs.text_quality(spark, sf_medium).where("held_out").join(labels, "doc_id").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.9
    unlabelled = score_quality(spark.createDataFrame(TEXTS, "doc_id long, text string"), labels.limit(0))
    assert {r.score for r in unlabelled.collect()} == {0.5}


def test_edited_test_items_are_found(spark):
    rng = random.Random(3)
    item = [f"item{i}" for i in range(30)]
    filler = [" ".join(f"x{rng.randrange(999)}" for _ in range(200)) for _ in range(3)]
    edited = [w if i % 7 else "changed" for i, w in enumerate(item)]
    documents = spark.createDataFrame([(1, f"{filler[0]} {' '.join(item)} {filler[1]}"), (2, f"{filler[1]} {' '.join(edited)}"),
                                       (3, filler[2]), (4, None), (5, " ".join(item[:8]))], "doc_id long, text string")
    items = spark.createDataFrame([(9, " ".join(item)), (8, None), (7, "two words")], "item_id long, text string")
    found = {r.doc_id: r for r in find_contamination(documents, items).collect()}
    assert set(found) == {1, 2} and found[1].score == 1.0 and found[1].start == len(filler[0]) + 1
    assert {r.doc_id for r in remove_contaminated(documents, items).collect()} == {3, 4, 5}


def test_short_items_are_found_by_few_surviving_seeds(spark):
    item = [f"word{i}" for i in range(1, 16)]
    edited = [f"changed{i}" if i in (4, 8, 12, 15) else w for i, w in enumerate(item, 1)]
    documents = spark.createDataFrame([(1, f"some text before {' '.join(edited)} and after"), (2, " ".join(item))], "doc_id long, text string")
    items = spark.createDataFrame([(9, " ".join(item))], "item_id long, text string")
    for corpus, ids in ((documents, {1, 2}), (documents.where("doc_id = 1"), {1})):
        found = {r.doc_id: r.score for r in find_contamination(corpus, items).collect()}
        assert set(found) == ids and found[1] == pytest.approx(19 / 30)


def test_every_alignment_is_found(spark):
    # Made-up items and texts: copies with replaced, added and dropped words, up to the limit of the score and beyond.
    rng = random.Random(3)
    items = [[f"w{rng.randrange(60)}" for _ in range(rng.choice([3, 4, 9, 16, 30]))] for _ in range(25)]
    texts = []
    for n in range(150):
        copy, rate = [], rng.choice([0.1, 0.3, 0.5])
        for word in rng.choice(items):
            edit = rng.choice("rad") if rng.random() < rate else ""
            copy += {"": [word], "r": ["new"], "a": [word, "new"], "d": []}[edit]
        texts.append([f"w{rng.randrange(60)}" for _ in range(rng.randrange(50))] + copy + ["end"] * rng.randrange(9))
    texts += [[x for w in items[-1] for x in (w, "new")], ["new" if i % 3 == 2 else w for i, w in enumerate(items[-2])]]

    def hashed(words):
        return np.array([hash(w) & (1 << 62) - 1 | 1 for w in words], np.uint64)

    want = {}
    for i, item in enumerate(items):
        scores, _ = align([hashed(item)] * len(texts), [hashed(t) for t in texts])
        want |= {(t, i): s / 2 / len(item) for t, s in enumerate(scores) if s >= len(item)}
    found = find_contamination(
        spark.createDataFrame([(i, " ".join(t), "x") for i, t in enumerate(texts)], "doc_id long, text string, _key string"),
        spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")).collect()
    assert len(want) > 100 and {(r.doc_id, r.item_id): r.score for r in found} == pytest.approx(want)


def test_removing_test_items_keeps_all_columns(spark):
    documents = spark.createDataFrame([(1, "a b c d e f", 5, 6), (2, None, 7, 8), (2, "", 7, 8)], "doc_id long, text string, _key int, key int")
    items = spark.createDataFrame([(1, "A b c d e f")], "item_id long, text string")
    assert sorted(map(tuple, remove_contaminated(documents, items).collect()), key=str) == [(2, "", 7, 8), (2, None, 7, 8)]
    assert remove_contaminated(documents, items.limit(0)).count() == 3
    assert remove_contaminated(documents.limit(0), items).count() == 0


def test_every_participant_is_the_assistant_once(spark):
    turns = [(1, 0, "system", "rules"), (1, 1, "ann", "hi"), (1, 2, "bo", "hello"), (1, 3, "ann", None), (1, 1, "ann", "hi"),
             (2, 1, None, "who"), (None, 5, "cy", "alone")]
    views = rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((str(v.conv_id), v.participant) for v in views) == [("1", "ann"), ("1", "bo"), ("None", "cy")]
    bo = next(v for v in views if v.participant == "bo")
    assert bo.n_turns == 4 and [bo.example[s.start:s.end] for s in bo.trained] == ["hello<|end|>"]
    assert "user name=ann\nhi" in bo.example and "system\nrules" in bo.example


def test_long_dialogues_join_from_their_parts(spark):
    # Made-up turns, numbered in steps of 100; cy speaks only once, and the rules change midway.
    said = [("system", "rules"), ("cy", "hi"), *((("ann", "bo")[i % 2], f"turn {i}") for i in range(150))]
    said[70] = ("system", "new rules")
    turns = [(1, 100 * i, who, what) for i, (who, what) in enumerate(said)] + [(2, 0, "ann", "a"), (2, 100, "bo", "b")]
    views = rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((v.participant, v.part, v.n_turns) for v in views if v.conv_id == 2) == [("ann", 0, 2), ("bo", 0, 2)]
    for person in ("ann", "bo", "cy"):
        parts = sorted((v for v in views if v.conv_id == 1 and v.participant == person), key=lambda v: v.part)
        assert [v.part for v in parts] == list(range(parts[0].n_parts)) and len(parts) == 3
        names = {"system": "system", person: "assistant"}
        whole = "".join(f"<|start|>{names.get(who, f'user name={who}')}\n{what}<|end|>\n" for who, what in said)
        assert "".join(v.example[v.own_start:] for v in parts) == whole
        assert [v.example[:v.own_start].count("<|start|>system") for v in parts] == [0, 1, 2]
        assert [v.example[s.start:s.end] for v in parts for s in v.trained] == [f"{what}<|end|>" for who, what in said if who == person]


def test_equal_turns_without_a_place_all_stay(spark):
    # Made-up turns.
    turns = [(1, None, "ann", "ok"), (1, None, "ann", "ok"), (None, 0, "bo", "hi"), (None, 0, "bo", "hi"), (2, 0, "cy", "yes"), (2, 0, "cy", "yes")]
    views = rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert {v.participant: (v.n_turns, len(v.trained)) for v in views} == {"ann": (2, 2), "bo": (2, 2), "cy": (1, 1)}


def test_shards_hold_every_token_in_slot_order(spark, texts, scratch):
    assert all(sorted(permute(np.arange(n), n, 5)) == list(range(n)) for n in (1, 2, 7, 1000))
    index = write_training_order(texts.coalesce(1), length=64, per_shard=10, folder=os.path.join(scratch, "shards")).collect()
    assert sorted(r.slot for r in index) == list(range(len(index)))
    shards = [np.fromfile(os.path.join(scratch, "shards", f), np.uint16) for f in sorted(os.listdir(os.path.join(scratch, "shards"))) if f.endswith("bin")]
    records = np.concatenate(shards).reshape(-1, 64)
    tokenizer = encoding(read_ranks())
    stream = [t for _, text in TEXTS for t in [*tokenizer.encode_ordinary(text or ""), END_OF_TEXT]]
    joined = records[permute(np.arange(len(records)), len(records), 1)].ravel()
    assert joined[:len(stream)].tolist() == stream and set(joined[len(stream):]) <= {END_OF_TEXT}


def test_texts_without_common_words_are_covered(spark):
    # Made-up lists and sentences; each pair begins alike and differs later.
    table = " ".join(f"item{i}" for i in range(40))
    pairs = [("name price stock apple 3 7", "name price stock pear 4 9", 1 / 11),
             ("Наша новая книга рассказывает про далёкие северные города", "Наша новая книга учит готовить вкусные домашние обеды", 1 / 15),
             (f"the list: {table} end", f"the list: {table.replace('item30', 'other')} end", 32 / 38),
             (f"{table}.", table.upper(), 1.0)]
    rows = spark.createDataFrame(pairs, "a string, b string, wanted double")
    found = rows.select("*", fingerprints.likeness(fingerprints.signatures(F.col("a")), fingerprints.signatures(F.col("b"))).alias("alike"))
    for row in found.collect():
        assert row.alike == pytest.approx(row.wanted), row


def test_following_across_ranges(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "ROWS_PER_RANGE", 3)
    rows = [(i * i, f"text {i}") for i in range(40)]
    found, _ = fingerprints.with_following(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text")
    got = {r.text: r.following for r in found.where("not ghost").collect()}
    assert got == {f"text {i}": f"text {(i - 1) % 40}" for i in range(40)}
