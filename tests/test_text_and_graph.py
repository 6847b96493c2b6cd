"""Word rules, line splitting, edge parsing and the graph operators on small built inputs."""

import collections

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import split_lines, split_members, tokenize_words
from tessera.operators import graph
from tessera.sources.edges import parse_edges


def test_word_boundaries(spark):
    df = spark.createDataFrame([("café abc1 a_b don't x-y",), ("Hello WORLD hello",), (None,)], "t string")
    words = [r[0] for r in df.select(F.explode(tokenize_words("t"))).collect()]
    assert words == ["caf", "don", "t", "x", "y", "hello", "world", "hello"]


def test_line_splitting(spark):
    rows = [("a\r\nb\rc\nd",), ("end\n",), ("\n",), ("",), (None,), ("x\n\ny",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(split_lines("t")).collect()]
    assert got == [["a", "b", "c", "d"], ["end"], [""], [], None, ["x", "", "y"]]


def test_member_trimming(spark):
    df = spark.createDataFrame([(" a@x ,\tb@y\n,, ,c@z",), (None,)], "t string")
    got = [r[0] for r in df.select(split_members("t")).collect()]
    assert got == [["a@x", "b@y", "c@z"], None]


def _lines(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")


def test_edge_parsing_dirty_lines(spark):
    lines = ["1 2", "\t3\t\t4  ", "5 6 w=3", "", "7", "8 8", "1 2"]
    e = parse_edges(_lines(spark, lines), keep=["line_no"]).orderBy("line_no").collect()
    assert [(r.line_no, r.src, r.dst) for r in e] == [
        (0, "1", "2"), (1, "3", "4"), (2, "5", "6"), (5, "8", "8"), (6, "1", "2")]


def _sample_graph(spark):
    # Edges i -> i+1 for i < 99, 99 -> 50, and i -> i+50 for i < 50.
    edges = [(str(i), str(i + 1)) for i in range(99)] + [("99", "50")] + [(str(i), str(i + 50)) for i in range(50)]
    return spark.createDataFrame(edges, "src string, dst string")


def test_degrees_and_euler_on_sample(spark):
    e = _sample_graph(spark)
    deg = {r.vertex: r.degree for r in graph.vertex_degrees(e).collect()}
    assert deg["0"] == 2 and deg["50"] == 4
    assert all(d == 3 for v, d in deg.items() if v not in ("0", "50"))
    row = graph.degree_parity(e).first()
    assert (row.vertices, row.all_even) == (100, False)


def test_pagerank_one_round_on_sample(spark):
    ranks = {r.vertex: r.rank for r in graph.pagerank(_sample_graph(spark), rounds=1)[0].collect()}
    assert len(ranks) == 99 and "0" not in ranks
    assert ranks["50"] == pytest.approx(1.85)
    assert all(ranks[str(i)] == pytest.approx(0.575) for i in range(1, 50))
    assert all(ranks[str(i)] == pytest.approx(1.425) for i in range(51, 100))
    assert sum(ranks.values()) == pytest.approx(99.85)


def test_empty_graph_is_even(spark):
    e = spark.createDataFrame([], "src string, dst string")
    row = graph.degree_parity(e).first()
    assert (row.vertices, row.odd_vertices, row.all_even) == (0, 0, True)


def _brute_pagerank(edges, rounds, tol=None):
    out = collections.Counter(s for s, _ in edges)
    ranks = {s: 1.0 for s in out}
    done = 0
    for r in range(1, rounds + 1):
        recv = collections.defaultdict(float)
        for s, d in edges:
            if s in ranks:
                recv[d] += ranks[s] / out[s]
        new = {v: 0.15 + 0.85 * x for v, x in recv.items()}
        change = max([abs(new.get(v, 0) - ranks.get(v, 0)) for v in set(new) | set(ranks)] or [0.0])
        ranks, done = new, r
        if tol is not None and change < tol:
            break
    return ranks, done


def test_pagerank_matches_sequential_loop(spark):
    import random
    rnd = random.Random(5)
    # Random edges with parallels, self-loops and a vertex linked to by many.
    edges = [(str(rnd.randrange(30)), str(rnd.choice([0, 0, 0, rnd.randrange(40)]))) for _ in range(200)]
    e = spark.createDataFrame(edges, "src string, dst string")
    for rounds, tol, block in [(3, None, 100_000), (100, 1e-6, 100_000), (6, None, 3), (100, 1e-6, 4)]:
        want, n_want = _brute_pagerank(edges, rounds, tol)
        ranks, n = graph.pagerank(e, rounds=rounds, tolerance=tol, block_rows=block)
        got = {r.vertex: r.rank for r in ranks.collect()}
        assert n == n_want
        assert got.keys() == want.keys()
        assert all(got[v] == pytest.approx(want[v], rel=1e-9) for v in want)


def test_adjacency_keeps_parallel_edges(spark):
    e = spark.createDataFrame([("a", "c"), ("a", "b"), ("a", "c"), ("b", "a")], "src string, dst string")
    got = {r.src: (r.neighbours, r.out_degree) for r in graph.adjacency_lists(e).collect()}
    assert got == {"a": (["b", "c", "c"], 3), "b": (["a"], 1)}


def _trails(edges):
    """Component trails by union-find."""
    root = {v: v for e in edges for v in e}

    def find(v):
        while root[v] != v:
            root[v] = root[root[v]]
            v = root[v]
        return v

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    degree = collections.Counter(v for e in edges for v in e)
    parts = collections.defaultdict(list)
    for v in root:
        parts[find(v)].append(degree[v])
    out = []
    for component, degrees in parts.items():
        odd = sum(d % 2 for d in degrees)
        out.append((component, len(degrees), sum(degrees) // 2, odd, {0: "circuit", 2: "path"}.get(odd, "none")))
    return sorted(out)


def test_component_trails_equal_union_find(spark):
    import random
    rnd = random.Random(9)
    chain = [(f"c{i}", f"c{i + 1}") for i in range(3000)]
    rnd.shuffle(chain)
    edges = [(str(rnd.randrange(900)), str(rnd.randrange(900))) for _ in range(450)] + [("é", "é"), ("a", "b"), ("b", "a"), ("a", "b")]
    edges += [(f"hub{i % 2}", f"leaf{i}") for i in range(500)] + chain
    e = spark.createDataFrame(edges, "src string, dst string")
    assert sorted(tuple(r) for r in graph.component_trails(e).collect()) == _trails(edges)
    assert graph.component_trails(e.limit(0)).collect() == []
