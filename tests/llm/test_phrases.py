import random
import re
from collections import Counter, defaultdict

import pytest

from tessera.llm import phrases
from tessera.llm.phrases import collocations

from .rows import odd_texts, words

SCHEMA = "text string, lang string"


def brute_force(rows, min_count, top):
    found = []
    by_language = defaultdict(list)
    for text, lang in rows:
        by_language["und" if lang is None else lang].append(text or "")
    for lang, texts in by_language.items():
        f, n = Counter(), 0
        for text in texts:
            for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text)):
                own = re.findall(r"[^\x20\x09]+", piece)
                n += len(own)
                f.update(tuple(own[i:i + k]) for k in range(1, 5) for i in range(len(own) - k + 1))
        phrases_ = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        hidden = {p[i:j] for p, a in phrases_.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]}
        scored = []
        for p in phrases_.keys() - hidden:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def corpus():
    """Made-up prose with fixed phrases, one of them in copies of a single text."""
    rng = random.Random(8)
    common = words(rng, 40)
    rows = []
    for i in range(400):
        text = rng.choices(common, k=40)
        for phrase in ("New York City", "in spite of the", "ça và", "a  b\tc"):
            if rng.random() < 0.4:
                text.insert(rng.randrange(len(text)), phrase)
        rows.append((rng.choice([" ", " ", ", ", "\n"]).join(text), rng.choice(["en", "en", "fr", None, ""])))
    rows += [("Only here. only here, ONLY HERE and only here", "en")] * 12
    return rows + [(t, "en") for t in odd_texts()]


@pytest.mark.parametrize(("min_count", "top"), [(30, 2000), (12, 7)])
def test_equals_a_direct_count(spark, min_count, top):
    rows = corpus()
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as n", "'x' as phrase").repartition(3)
    found = sorted(tuple(r) for r in collocations(docs, min_count=min_count, top=top).collect())
    assert found == brute_force(rows, min_count, top) and len(found) > 10


def test_an_empty_sample_is_made_up_for_by_further_passes(spark, monkeypatch):
    monkeypatch.setattr(phrases, "_proposed", lambda texts, _: texts.where("false").selectExpr("0L as key"))
    rows = corpus()
    found = sorted(tuple(r) for r in collocations(spark.createDataFrame(rows, SCHEMA)).collect())
    assert found == brute_force(rows, 30, 2000)


def test_two_words_in_all(spark):
    found = collocations(spark.createDataFrame([("One two.", "en")], SCHEMA), min_count=1).collect()
    assert [tuple(r) for r in found] == [("en", 1, "one two", 1, 1, 1, 2, 1_000_000)]


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
