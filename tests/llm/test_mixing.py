import random

from tessera.llm.mixing import BLOCK_WORDS, mix_sources, source_quotas

from .rows import SCHEMA, documents, odd_texts, words


def expected_targets(sizes, weights=(5, 2, 1)):
    """Share 150% of all words by weight; what a source cannot take goes to the others."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    total, full = 1.5 * sum(sizes.values()), set()
    while True:
        left, rest = total - sum(2 * sizes[s] for s in full), [s for s in names if s not in full]
        share = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        more = {s for s in rest if share[s] > 2 * sizes[s]}
        if not more:
            return {s: share.get(s, 2.0 * sizes[s]) for s in names}
        full |= more


def test_sources_come_near_their_targets(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(words(rng, rng.randint(0, 300))), rng.choice(["web"] * 5 + ["books", "code", "news", None])) for i in range(400)]
    rows += [(900 + i, t, "odd") for i, t in enumerate(odd_texts())] + rows[:5]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as target")
    found = mix_sources(docs).collect()
    assert len(found) == len(rows)
    sizes, taken, target = {}, {}, {}
    for r in found:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        target[r["source"]] = r["target"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    want = expected_targets(sizes)
    for s in sizes:
        assert abs(target[s] - want[s]) < 1e-6 * want[s] + 1e-6 and abs(taken[s] - want[s]) <= BLOCK_WORDS
    assert all(r["source_size"] == sizes[r["source"]] for r in found)
    again = mix_sources(docs.repartition(7)).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))


def test_a_source_smaller_than_a_block_stays(spark):
    rng = random.Random(7)
    rows = [(i, " ".join(words(rng, 200)), "web") for i in range(20)] + [(50, " ".join(words(rng, 20)), "letters")]
    found = {r["doc_id"]: r for r in mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[50]["target"] == found[50]["taken"] == 40


def test_empty_and_textless_tables(spark):
    assert mix_sources(documents(spark, [])).collect() == []
    assert [r["taken"] for r in mix_sources(documents(spark, [None, ""])).collect()] == [0, 0]


def test_blocks_go_to_the_highest_quotients(spark):
    rng = random.Random(8)
    sizes = {f"s{i}": rng.choice([0, 3, 90, 700, 4_000, 90_000]) + rng.randint(0, 50) for i in range(9)} | {None: 12_345}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r["source"]: r for r in source_quotas(table, shards=7).collect()}
    targets = {s: r["target"] for s, r in found.items()}
    n_blocks = int(sum(targets.values()) / BLOCK_WORDS + 0.5)
    order, held = sorted(sizes, key=lambda s: (s is None, s or "")), dict.fromkeys(sizes, 0)
    quotas = {s: [] for s in sizes}
    for shard in range(1, 8):
        before = dict(held)
        while sum(held.values()) < n_blocks * shard // 7:
            held[max(order, key=lambda s: targets[s] / (2 * held[s] + 1))] += 1
        for s in sizes:
            quotas[s].append(held[s] - before[s])
    assert {s: r["quotas"] for s, r in found.items()} == quotas


def test_shards_change_the_selection_and_not_the_totals(spark):
    rng = random.Random(9)
    rows = [(i, " ".join(words(rng, rng.randint(0, 400))), rng.choice(["web", "web", "code", "books"])) for i in range(300)]
    rows.append((999, " ".join(words(rng, 20_000)), "books"))
    docs = spark.createDataFrame(rows, SCHEMA)
    runs = [{r["doc_id"]: r for r in mix_sources(docs, shards=n).collect()} for n in (1, 16)]
    totals = [{s: sum(r["taken"] for r in run.values() if r["source"] == s) for s in ("web", "code", "books")} for run in runs]
    assert totals[0] == totals[1]
    assert any(runs[0][i]["taken"] != runs[1][i]["taken"] for i in runs[0])
    assert all(0 <= r["taken"] <= 2 * r["size"] for run in runs for r in run.values())


def test_documents_without_other_columns_and_with_any_name(spark):
    docs = spark.createDataFrame([(1, "a b c", "web", 5)], "doc_id long, text string, source string, _ int")
    assert mix_sources(docs).first()["_"] == 5
