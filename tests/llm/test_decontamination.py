import random
import re

from tessera.llm.decontamination import benchmark_hits, is_contaminated, n_hit_words

from .rows import by_id, documents, odd_texts, words


def tokens(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window=13):
    own, hit, found = tokens(text), set(), set()
    for name, item in items:
        item = tokens(item)
        size = min(window, len(item))
        runs = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i:i + size]) in runs:
                hit.update(range(i, i + size))
                found.add(name)
    return len(own), len(hit), sorted(found)


def test_hits_equal_those_of_a_direct_search(spark):
    rng = random.Random(8)
    items = [(f"q{i}", " ".join(words(rng, n))) for i, n in enumerate([40, 13, 12, 5, 2, 1, 200])]
    items += [("copy", items[0][1].upper()), ("none", ""), ("null", None), ("signs", "?!"), ("q1", items[1][1])]
    texts = odd_texts()
    for _ in range(30):
        text = words(rng, rng.randint(0, 120))
        quoted = rng.choice(items[:7])[1].split()
        start = rng.randrange(len(quoted))
        at = rng.randint(0, len(text))
        texts.append(rng.choice([" ", ", ", "\n"]).join(text[:at] + quoted[start:start + rng.randint(1, 40)] + text[at:]))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    # Small blocks: the benchmark is searched in several parts.
    hits = benchmark_hits(documents(spark, texts, extra="n_words"), benchmark, block_words=60)
    found = by_id(hits.withColumns({"n_hit": n_hit_words(), "contaminated": is_contaminated()}))
    for i, text in enumerate(texts, 1):
        n, n_hit, names = brute_force(text, items)
        row = found[i]
        assert (row["n_words"], row["n_hit"], row["hit_items"]) == (n, n_hit, names)
        assert row["contaminated"] == (n_hit > 0 and 20 * n_hit >= n)


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([("q", "one two three")], "item_id string, text string")
    assert benchmark_hits(documents(spark, []), benchmark).collect() == []
    row = benchmark_hits(documents(spark, ["one two three"]), benchmark.limit(0)).first()
    assert (row["n_words"], row["hit_spans"], row["hit_items"]) == (3, [], [])
