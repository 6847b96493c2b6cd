"""Jobs whose result has no SQL form, checked on the small tables against exact or brute-force answers."""

import collections
import json
import os

import duckdb

from tessera.plans import events, links, scores, transactions


def _duck(data_dir, sql):
    con = duckdb.connect()
    for t in ["transactions", "scores", "link_lines", "log_events"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(sql).fetchall()


def test_distinct_estimates_within_bounds(spark, mid_dir):
    exact = {t: (u, i) for t, u, i in _duck(
        mid_dir, "SELECT tenant_id, count(DISTINCT user_id), count(DISTINCT item_id) FROM transactions GROUP BY 1")}
    got = {r.tenant_id: (r.users, r.items) for r in transactions.tenant_distinct_users_approx(spark, mid_dir)
           .collect()}
    assert got.keys() == exact.keys()
    errs = [abs(g - e) / e for t in exact for g, e in zip(got[t], exact[t]) if e]
    assert max(errs) <= 0.10
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def _check_ranked(rows, group_keys, n, candidates_per_group):
    per = collections.defaultdict(list)
    for r in rows:
        per[tuple(r[k] for k in group_keys)].append(r)
    for key, lst in per.items():
        lst.sort(key=lambda r: r["rank"])
        k = min(n, candidates_per_group(key))
        assert [r["rank"] for r in lst] == list(range(1, k + 1)), key
        assert all(a["score"] >= b["score"] for a, b in zip(lst, lst[1:])), key
    return per


def test_tenant_factor_model_output(spark, small_dir):
    rows = [r.asDict() for r in transactions.tenant_als_recommendations(spark, small_dir).collect()]
    counts = transactions.counts(spark, small_dir).collect()
    items = collections.defaultdict(set)
    users = collections.defaultdict(set)
    for c in counts:
        items[c.tenant_id].add(c.item_id)
        users[c.tenant_id].add(c.user_id)
    per = _check_ranked(rows, ["tenant_id", "user_id"], 10, lambda key: len(items[key[0]]))
    assert {(t, u) for t, u in per} == {(t, u) for t in users for u in users[t]}
    assert all(r["item_id"] in items[r["tenant_id"]] for r in rows)


def test_score_file_model_output(spark, small_dir):
    rows = [r.asDict() for r in scores.score_file_recommendations(spark, small_dir).collect()]
    kept = scores.clean_scores(scores.scores(spark, small_dir)).collect()
    customers = {k.customer_id for k in kept}
    products = {k.product_id for k in kept}
    cust = [r for r in rows if r["kind"] == "customer"]
    prod = [r for r in rows if r["kind"] == "product"]
    _check_ranked(cust, ["subject_id"], 10, lambda key: len(products))
    _check_ranked(prod, ["subject_id"], 10, lambda key: len(customers))
    assert {r["subject_id"] for r in cust} == customers and {r["other_id"] for r in cust} <= products
    assert {r["subject_id"] for r in prod} == products and {r["other_id"] for r in prod} <= customers


def test_converged_pagerank_matches_a_sequential_loop(spark, small_dir):
    edges = [(s, d) for s, d in _duck(small_dir, r"""
        SELECT t[1], t[2] FROM (SELECT regexp_extract_all(line, '[^ \t\n\x0B\f\r]+') AS t FROM link_lines)
        WHERE len(t) >= 2""")]
    out = collections.Counter(s for s, _ in edges)
    ranks, rounds = {s: 1.0 for s in out}, 0
    for r in range(1, 101):
        recv = collections.defaultdict(float)
        for s, d in edges:
            if s in ranks:
                recv[d] += ranks[s] / out[s]
        new = {v: 0.15 + 0.85 * x for v, x in recv.items()}
        change = max([abs(new.get(v, 0) - ranks.get(v, 0)) for v in set(new) | set(ranks)] or [0.0])
        ranks, rounds = new, r
        if change < 1e-6:
            break
    got = {r.vertex: (r.rank, r.rounds) for r in links.link_pagerank_converged(spark, small_dir).collect()}
    assert got.keys() == ranks.keys()
    assert all(v[1] == rounds for v in got.values())
    assert all(abs(got[v][0] - ranks[v]) <= 1e-9 * max(1.0, ranks[v]) for v in ranks)


def test_schemaless_event_documents(spark, small_dir):
    rows = events.normalize_event_metadata(spark, small_dir).select("doc_json").collect()
    src = events.log_events(spark, small_dir).collect()
    want = collections.Counter()
    for r in src:
        d = {"nanoseconds": r.nanoseconds, "hostname": r.hostname, "priority": r.priority, "message": r.message,
             "metadata": r.metadata,
             "timestamp": None if r.timestamp is None else int(r.timestamp.timestamp() * 1000 // 1)}
        want[json.dumps({k: v for k, v in d.items() if v is not None}, sort_keys=True)] += 1
    got = collections.Counter(json.dumps({k: v for k, v in json.loads(r.doc_json).items() if v is not None},
                                         sort_keys=True) for r in rows)
    assert got == want
