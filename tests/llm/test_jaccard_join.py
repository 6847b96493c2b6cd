import random
import re

import pytest

from tessera.llm.jaccard_join import similar_groups

from .rows import SCHEMA, SPACE, by_id, documents, odd_texts, words


def shingle_set(text, n):
    found = re.findall(SPACE, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + n]) for i in range(len(found) - n + 1)} if len(found) >= n else {tuple(found)} - {()}


def brute_force(texts, n, percent):
    """Smallest reachable id of every text, by comparing all pairs."""
    sets = {i: shingle_set(t, n) for i, t in enumerate(texts, 1)}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def near_copies(seed):
    """Families of texts with growing numbers of changes, so that many pairs lie close to the threshold."""
    rng, texts = random.Random(seed), []
    passage = words(rng, 30)
    for _ in range(12):
        base = words(rng, rng.choice([2, 5, 12, 40, 150, 400]))
        for _ in range(8):
            changed = base[:]
            for _ in range(rng.randint(0, 1 + len(base) // 25)):
                changed[rng.randrange(len(changed))] = rng.choice(["new", "other", "Word"])
            if rng.random() < 0.3:
                changed += words(rng, rng.randint(1, 1 + len(base) // 8))
            texts.append(" ".join(changed).upper() if rng.random() < 0.2 else " ".join(changed))
        texts.append(" ".join(words(rng, 60) + passage))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("ngram", "percent", "chunk"), [(3, 90, 400_000), (5, 80, 300)])
def test_groups_equal_those_of_all_pairs(spark, ngram, percent, chunk):
    texts = near_copies(percent) + odd_texts()
    found = by_id(similar_groups(documents(spark, texts), ngram=ngram, percent=percent, chunk_ngrams=chunk))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == brute_force(texts, ngram, percent)


def test_repeated_rows_and_null_ids(spark):
    text = " ".join(words(random.Random(1), 30))
    docs = spark.createDataFrame([(4, text, "a"), (4, text, "a"), (None, text, "a"), (9, text, None), (2, None, "a")], SCHEMA)
    found = sorted((r["doc_id"] or 0, r["component_id"]) for r in similar_groups(docs).collect())
    assert found == [(0, None), (2, 2), (4, 4), (4, 4), (9, 4)]


def test_empty_table(spark):
    assert similar_groups(documents(spark, [])).collect() == []
