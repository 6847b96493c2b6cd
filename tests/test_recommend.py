"""Item similarity, user recommendations, hot-key blocking and the factor model."""

import collections
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.operators import als, evaluate, recommend
from tessera.operators.pairs import blocked_join
from tessera.operators.recommend import top_n


def _counts(spark, rows):
    return spark.createDataFrame(rows, "tenant_id string, user_id long, item_id long, score double")


def _brute(rows, n=10):
    by_t = collections.defaultdict(lambda: collections.defaultdict(dict))
    for t, u, i, c in rows:
        by_t[t][u][i] = c
    sims, recs = {}, {}
    for t, users in by_t.items():
        items = {i for u in users.values() for i in u}
        norm = {i: math.sqrt(sum(u.get(i, 0) ** 2 for u in users.values())) for i in items}
        dot = collections.defaultdict(float)
        for u in users.values():
            for i in u:
                for j in u:
                    if i != j:
                        dot[(i, j)] += u[i] * u[j]
        s = {k: v / (norm[k[0]] * norm[k[1]]) for k, v in dot.items()}
        for i in items:
            cand = sorted(((round(v, 6), j, v) for (a, j), v in s.items() if a == i), key=lambda x: (-x[0], x[1]))
            sims[(t, i)] = [(j, v) for _, j, v in cand[:n]]
        for u, mine in users.items():
            sc = collections.defaultdict(float)
            for i, c in mine.items():
                for (a, j), v in s.items():
                    if a == i and j not in mine:
                        sc[j] += c * v
            ranked = sorted(((round(v, 6), j, v) for j, v in sc.items()), key=lambda x: (-x[0], x[1]))
            if ranked:
                recs[(t, u)] = [(j, v) for _, j, v in ranked[:n]]
    return sims, recs


def _random_rows(seed=3):
    rnd = random.Random(seed)
    rows = set()
    for t in ["t1", "t2"]:
        for _ in range(150):
            # user 1 of each tenant is very active, like a hot key
            u = 1 if rnd.random() < 0.3 else rnd.randrange(2, 25)
            rows.add((t, u, rnd.randrange(1, 40), float(rnd.randrange(1, 4))))
    uniq = {}
    for t, u, i, c in rows:
        uniq[(t, u, i)] = c
    return [(t, u, i, c) for (t, u, i), c in uniq.items()]


def test_similarities_and_recommendations_match_brute_force(spark):
    rows = _random_rows()
    want_sims, want_recs = _brute(rows)
    c = _counts(spark, rows)
    sims = recommend.item_similarities(c, block_rows=7)
    got_s = collections.defaultdict(list)
    for r in recommend.similar_items(c, 10, sims=sims).orderBy("rank").collect():
        got_s[(r.tenant_id, r.item_id)].append((r.similar_item_id, r.score))
    for k, v in want_sims.items():
        assert [j for j, _ in got_s.get(k, [])] == [j for j, _ in v]
        assert all(a[1] == pytest.approx(b[1]) for a, b in zip(got_s.get(k, []), v))
    got_r = collections.defaultdict(list)
    for r in recommend.user_recommendations(c, 10, sims=sims, block_rows=5).orderBy("rank").collect():
        got_r[(r.tenant_id, r.user_id)].append((r.item_id, r.score))
    assert set(got_r) == set(want_recs)
    for k, v in want_recs.items():
        assert [j for j, _ in got_r[k]] == [j for j, _ in v]


def test_blocked_join_equals_plain_join(spark):
    left = spark.createDataFrame([(k, i) for k in range(3) for i in range(k * 20 + 1)], "k int, a int")
    right = spark.createDataFrame([(k, j) for k in range(3) for j in range(30 - k * 10)], "k int, b int")
    want = sorted(tuple(r) for r in left.join(right, "k").collect())
    got = sorted(tuple(r) for r in blocked_join(left, right, ["k"], "a", "b", block_rows=4)
                 .select("k", "a", "b").collect())
    assert got == want


def test_tenants_never_mix(spark):
    rows = _random_rows()
    base = {(r.tenant_id, r.item_id, r.rank): r.similar_item_id
            for r in recommend.similar_items(_counts(spark, rows)).collect()}
    changed = [r for r in rows if r[0] == "t1"] + [("t2", 99, 1, 5.0), ("t2", 98, 2, 1.0)]
    after = {(r.tenant_id, r.item_id, r.rank): r.similar_item_id
             for r in recommend.similar_items(_counts(spark, changed)).collect()}
    assert {k: v for k, v in base.items() if k[0] == "t1"} == {k: v for k, v in after.items() if k[0] == "t1"}


def test_factor_model_ranks_held_out_items_above_random(spark):
    rnd = random.Random(11)
    # Two tenants, each with user groups that prefer disjoint item groups.
    rows, held = [], []
    for t in ["a", "b"]:
        for u in range(60):
            group = u % 3
            liked = [group * 20 + x for x in rnd.sample(range(20), 8)]
            held.append((t, u, liked[0]))
            rows += [(t, u, i, float(rnd.randrange(1, 3))) for i in liked[1:]]
    train = spark.createDataFrame(rows, "tenant_id string, user_id long, item_id long, score double")
    users, items = als.fit(train, "tenant_id", "user_id", "item_id", "score", rank=6)
    uf = {(r.tenant_id, r.user_id): [r[f"f{j}"] for j in range(6)] for r in users.collect()}
    itf = {(r.tenant_id, r.item_id): [r[f"f{j}"] for j in range(6)] for r in items.collect()}
    wins = 0
    for t, u, i in held:
        x = uf[(t, u)]

        def score(it, x=x, t=t):
            return sum(a * b for a, b in zip(x, itf[(t, it)])) if (t, it) in itf else -1e9

        others = [it for (tt, it) in itf if tt == t]
        rand = [score(rnd.choice(others)) for _ in range(20)]
        wins += score(i) > sorted(rand)[len(rand) // 2]
    assert wins / len(held) > 0.8
    recs = als.recommend(users, items, "tenant_id", "user_id", "item_id", n=10, block=16)
    per_user = collections.defaultdict(list)
    for r in recs.collect():
        per_user[(r.tenant_id, r.user_id)].append((r.rank, r.score, r.item_id))
    n_items = {t: len([1 for (tt, _) in itf if tt == t]) for t in ["a", "b"]}
    for (t, u), lst in per_user.items():
        lst.sort()
        assert [r for r, _, _ in lst] == list(range(1, min(10, n_items[t]) + 1))
        assert all(a[1] >= b[1] for a, b in zip(lst, lst[1:]))
        assert all((t, i) in itf for _, _, i in lst)


def test_popular_items_ties(spark):
    tx = spark.createDataFrame([("t", u, i) for u, i in [(1, 5), (2, 5), (1, 6), (2, 6), (2, 6), (3, 7)]],
                               "tenant_id string, user_id long, item_id long")
    got = [(r.rank, r.item_id, r.users, r.transactions) for r in recommend.popular_items(tx, 2).orderBy("rank")
           .collect()]
    assert got == [(1, 6, 2, 3), (2, 5, 2, 2)]


JOBS = {
    "similar items": lambda tx, c: recommend.similar_items(c),
    "user lists": lambda tx, c: recommend.user_recommendations(c),
    "both from stored similarities": lambda tx, c: recommend.user_recommendations(c, sims=recommend.item_similarities(c).localCheckpoint()),
    "coverage": lambda tx, c: evaluate.item_coverage(c, recommend.user_recommendations(c)),
    "hit rates": lambda tx, c: evaluate.holdout_hit_rates(tx),
}


@pytest.mark.parametrize("job", JOBS)
def test_only_the_best_of_each_block_are_shuffled_for_ranking(spark, monkeypatch, job):
    """Ranked are ten rows for each item or user at most, not every candidate."""
    tx = spark.createDataFrame([(t, u, i, k) for k, (t, u, i, _) in enumerate(_random_rows())],
                               "tenant_id string, user_id long, item_id long, transaction_id long").withColumn("uploaded_at", F.col("transaction_id"))
    ranked = []
    monkeypatch.setattr(recommend, "top_n", lambda df, group, *rest: ranked.append((df, group)) or top_n(df, group, *rest))
    JOBS[job](tx, recommend.interaction_counts(tx))
    (df, group), = ranked
    assert df.groupBy(*group).count().agg(F.max("count")).first()[0] == 10


def test_similarities_take_few_bytes_for_each_pair_of_items(spark):
    """One user with every item makes all items similar; their table stays small."""
    items = 300
    rows = [("t", 0, i, 1.0 + i % 3) for i in range(items)] + [("t", u, u * i % items, 1.0) for u in range(1, 40) for i in range(1, 5)]
    found = recommend.item_similarities(recommend.interaction_counts(_counts(spark, rows)), block_rows=100).toArrow()
    assert 0 < found.nbytes < 2 * items * items


def test_scores_that_are_not_whole_numbers(spark):
    rows = [(t, u, i, c / 7) for t, u, i, c in _random_rows(5)]
    c = _counts(spark, rows)
    sims = recommend.item_similarities(c, block_rows=7)
    got = {(r.tenant_id, r.item_id, r.similar_item_id): r.score for r in recommend.similar_items(c, 10, sims=sims).collect()}
    assert got == pytest.approx({(*k, j): v for k, found in _brute(rows)[0].items() for j, v in found})


def test_only_tested_users_get_lists(spark, monkeypatch):
    """Users with a single item have nothing held out, so no list is made for them."""
    rows = [("t", u, i) for u in range(4) for i in range(u, u + 4)] + [("t", u, 2) for u in range(10, 30)]
    tx = spark.createDataFrame([(*r, k) for k, r in enumerate(rows)], "tenant_id string, user_id long, item_id long, transaction_id long")
    ranked = []
    monkeypatch.setattr(recommend, "top_n", lambda df, *rest: ranked.append(df) or top_n(df, *rest))
    rates = evaluate.holdout_hit_rates(tx.withColumn("uploaded_at", F.col("transaction_id")))
    assert rates.first().tested == 4
    assert {r.user_id for r in ranked[0].select("user_id").distinct().collect()} == set(range(4))


def test_lonely_items_and_empty_blocks(spark):
    c = _counts(spark, [("a", 1, 1, 1.0), ("b", 1, 1, 1.0), ("b", 1, 2, 1.0), ("b", 2, 2, 2.0)])
    sims = recommend.item_similarities(c, block_rows=1)
    assert sorted(r[:4] for r in recommend.similar_items(c, sims=sims).collect()) == [("b", 1, 1, 2), ("b", 2, 1, 1)]
    assert [r[:4] for r in recommend.user_recommendations(c, sims=sims, block_rows=1).collect()] == [("b", 2, 1, 1)]


def test_halves_round_as_in_spark(spark):
    values = [1 / 128, 0.1234565, 1.0000005, 0.3, 2.5e-7, 123.4567895, 0.9999995]
    want = [r[0] for r in spark.createDataFrame([(v,) for v in values], "x double").select(F.round("x", 6)).collect()]
    assert (recommend._rounded(np.array(values)) / 1e6).tolist() == want


def test_factor_blocks_are_not_collected_into_rows(spark):
    factors = spark.createDataFrame([("t", i, float(i), 1.0) for i in range(30)], "g string, id long, f0 double, f1 double")
    got = als.recommend(factors.withColumnRenamed("id", "u"), factors.withColumnRenamed("id", "i"), "g", "u", "i", n=3, block=7)
    assert "collect_list" not in got._jdf.queryExecution().toString()
    assert {r.u: r.i for r in got.where("rank = 1").collect()} == {0: 0} | {u: 29 for u in range(1, 30)}
