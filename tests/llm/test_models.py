"""Trained models: held-out accuracy on the tables, exact sums on small rows."""

import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import language, toxicity
from tessera.llm.lattice_lm import DISCOUNT, Lattice, load_pieces, text_probabilities, word_log_p
from tessera.llm.scan import TextSlice
from tessera.sources.tables import read_table

from .rows import SPACE, by_id, documents, odd_texts, words


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder with a vocabulary")
    return os.path.join(folder, "piece_bpe_32k.model")


def test_language_of_held_out_documents(spark, mid_dir):
    docs = read_table(spark, mid_dir, "documents").select("doc_id", "lang")
    found = language.document_languages(spark, mid_dir).where("held_out").join(docs, "doc_id").where(
        "lang is not null and lang_pred <> 'und'")
    right, n = found.agg(F.avg(F.expr("cast(lang = lang_pred as double)")), F.count("*")).first()
    assert n > 100 and right > 0.95


def test_language_of_odd_rows(spark):
    docs = documents(spark, ["der Hund und die Katze", "the dog and the cat", None, "", "123 !", "the Katze"]).withColumn(
        "lang", F.expr("case doc_id when 1 then 'de' when 2 then 'en' end"))
    found = by_id(language.identify_language(docs, F.lit(True)))
    assert [found[i]["lang_pred"] for i in (1, 2, 3, 4, 5)] == ["de", "en", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    untrained = language.identify_language(docs, F.lit(False)).collect()
    assert {r["lang_pred"] for r in untrained} == {"und"}
    assert language.identify_language(docs.limit(0), F.lit(True)).collect() == []


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = read_table(spark, folder, "labels").where("toxic is not null").select("doc_id", "toxic").distinct()
    rows = toxicity.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").collect()
    bad, good = ([r["score"] for r in rows if r["toxic"] == k] for k in (1, 0))
    above = sum((b > g) + 0.5 * (b == g) for b in bad for g in good) / (len(bad) * len(good))
    assert bad and above > 0.9
    assert np.mean([r["predicted"] == r["toxic"] for r in rows]) > 0.9


def test_toxicity_sees_through_inserted_characters(spark):
    # "glorbat" is a made-up insult.
    clean = ["we walked home along the river", "the meeting starts at noon", "her garden has many flowers", "trains run every hour today"]
    texts = [f"{c} number {i}" for i in range(15) for c in clean] + [f"{c} glorbat {i}" for i in range(5) for c in clean]
    rows = spark.createDataFrame([(t, "glorbat" in t) for t in texts], "text string, toxic boolean")
    machine = toxicity.train(rows)
    tests = ["what a glo-rbat he is", "g l o r b a t", "glorrbat", "a quiet walk home", *odd_texts()]
    found = by_id(toxicity.score_toxicity(documents(spark, tests, extra="toxicity"), machine))
    assert all(found[i]["toxicity"] > 0.5 for i in (1, 2, 3)) and all(found[i]["toxicity"] < 0.5 for i in range(4, 8))
    assert all(0 <= r["toxicity"] <= 1 for r in found.values())
    nothing = toxicity.train(rows.limit(0))
    assert toxicity.score_toxicity(documents(spark, ["a"]), nothing).first()["toxicity"] < 0.5


def test_copies_of_a_long_toxic_text_leave_room_for_other_insults(spark):
    # "glorbat" and "snivquex" are made-up insults.
    rng = random.Random(6)
    clean = [" ".join(words(rng, 12)) for _ in range(300)]
    long = " ".join(["snivquex", *dict.fromkeys(w + "xy" for w in words(rng, 6000))])
    bad = [f"{' '.join(words(rng, 12))} glorbat" for _ in range(8)]
    # Half of the copies differ by a number at the end.
    texts = [(t, False) for t in clean] + [(t, True) for t in [*bad, *[long] * 30, *(f"{long} {i}" for i in range(30))]]
    machine = toxicity.train(spark.createDataFrame(texts, "text string, toxic boolean"))
    found = by_id(toxicity.score_toxicity(documents(spark, ["la glorbat me", "la me po"]), machine))
    assert found[1]["toxicity"] > 0.5 > found[2]["toxicity"]


def test_lattice_sums_over_all_spellings(vocabulary):
    pieces = load_pieces(vocabulary)
    known = {(size, int(h)): pieces.log_p[n] for size, (hashes, numbers) in pieces.by_length.items()
             for h, n in zip(hashes, numbers, strict=True)}

    def likelihood(word: bytes) -> float:
        if not word:
            return 1.0
        total = 0.0
        for size in range(1, len(word) + 1):
            own = TextSlice(np.frombuffer(word[:size], dtype=np.uint8), np.array([0, size])).span_hashes(np.array([0]), np.array([size]))
            if (size, int(own[0])) in known:
                total += math.exp(known[size, int(own[0])]) * likelihood(word[size:])
        return total

    words = [b"water", "▁the".encode(), "zéro".encode(), b"x"]
    part = TextSlice(np.frombuffer(b"".join(words), dtype=np.uint8), np.cumsum([0, *map(len, words)]))
    found, _ = Lattice(part, pieces).forward()
    assert np.allclose(found, [math.log(likelihood(w)) for w in words])


def test_long_words_take_seconds_and_sum_over_all_spellings(vocabulary):
    pieces, rng = load_pieces(vocabulary), np.random.default_rng(3)
    texts = [b"water", bytes(rng.integers(0x30, 0x7B, 3_000, dtype=np.uint8)), "日本語の文".encode() * 200, b"the"]
    part = TextSlice(np.frombuffer(b"".join(texts), dtype=np.uint8), np.cumsum([0, *map(len, texts)]))
    assert np.allclose(word_log_p(part, pieces), Lattice(part, pieces).forward()[0])
    data = rng.integers(0x30, 0x7B, 1_000_000, dtype=np.uint8)
    began = time.process_time()
    assert word_log_p(TextSlice(data, np.array([0, len(data)])), pieces)[0] < -1_000_000
    assert time.process_time() - began < 20


def test_score_of_a_text_sums_over_counted_words_and_spellings(spark, vocabulary, monkeypatch):
    monkeypatch.setattr("tessera.llm.lattice_lm.FIT_ROUNDS", 0)
    train, text = ["the cat saw the dog", "a dog ran", "x" * 2_000], "the zebra saw a dog"
    found = by_id(text_probabilities(documents(spark, [*train, text]), F.col("doc_id") < 4, vocabulary))
    counts = Counter(w for t in train for w in t.split())
    counted, distinct, ends, pieces = sum(counts.values()), len(counts), len(train), load_pieces(vocabulary)
    end_p = (ends + 0.5) / (counted + ends + 1)
    total = math.log10(end_p)
    for w in text.split():
        spelling = "▁".encode() + w.encode()
        part = TextSlice(np.frombuffer(spelling, dtype=np.uint8), np.array([0, len(spelling)]))
        spelled = math.exp(Lattice(part, pieces).forward()[0][0])
        total += math.log10((1 - end_p) * (max(counts[w] - DISCOUNT, 0) + DISCOUNT * distinct * spelled) / counted)
    assert math.isclose(found[4]["score"], total, rel_tol=1e-9)


def test_base_score_equals_a_direct_sum(spark, vocabulary):
    texts = ["The cat saw the dog", "the dog ran", "a zebra Ran", *odd_texts()]
    train = {i: i != 3 for i in range(1, len(texts) + 1)}
    rows = documents(spark, texts, extra="score")
    found = by_id(text_probabilities(rows, F.col("doc_id") != 3, vocabulary))

    def tokens(text):
        return [w.encode() for w in re.findall(SPACE, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))] + [None]

    counts = Counter(t for i, text in enumerate(texts, 1) if train[i] for t in tokens(text))
    total = sum(counts.values())
    for i, text in enumerate(texts, 1):
        own, row = tokens(text), found[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(t in counts for t in own), total)
        want = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        assert math.isclose(row["base_score"], want, rel_tol=1e-9) and row["score"] < 0
    assert text_probabilities(rows.limit(0), F.lit(True), vocabulary).collect() == []
