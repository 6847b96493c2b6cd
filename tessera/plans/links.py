"""Link-graph jobs over edge lists stored as text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import graph
from ..sources.edges import parse_edges
from ..sources.tables import read_table

# Rounds of the fixed-length PageRank job.
FIXED_ROUNDS = 10
# Convergence bound and round cap of the converged PageRank job.
CONVERGENCE_TOLERANCE = 1e-6
MAX_ROUNDS = 100


def edges(spark: SparkSession, data_dir: str, keep_line_no: bool = False) -> DataFrame:
    lines = read_table(spark, data_dir, "link_lines").select("line_no", "line")
    return parse_edges(lines, "line", keep=["line_no"] if keep_line_no else [])


def parse_link_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed edges ``(line_no, src, dst)`` from the edge-list lines."""
    return edges(spark, data_dir, keep_line_no=True)


def link_adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.adjacency_lists(edges(spark, data_dir))


def link_vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.vertex_degrees(edges(spark, data_dir))


def link_euler_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.degree_parity(edges(spark, data_dir))


def link_component_trails(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full Euler test: whether each connected part of the graph has a walk over all its edges."""
    return graph.component_trails(edges(spark, data_dir))


def link_rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    c = graph.rank_contributions(edges(spark, data_dir, keep_line_no=True))
    return c.select("line_no", "src", "dst", "contribution")


def link_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """One round of unnormalised PageRank."""
    ranks, _ = graph.pagerank(edges(spark, data_dir), rounds=1)
    return ranks


def link_pagerank_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    ranks, _ = graph.pagerank(edges(spark, data_dir), rounds=FIXED_ROUNDS)
    return ranks


def link_pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    ranks, n = graph.pagerank(edges(spark, data_dir), rounds=MAX_ROUNDS, tolerance=CONVERGENCE_TOLERANCE)
    return ranks.withColumn("rounds", F.lit(n).cast("int"))


# DuckDB: the edge list, first two white-space tokens of lines with at least two.
EDGES_SQL = r"""
SELECT line_no, t[1] AS src, t[2] AS dst FROM (
  SELECT line_no, regexp_extract_all(line, '[^ \t\n\x0B\f\r]+') AS t FROM link_lines)
WHERE len(t) >= 2
"""

PARSE_LINK_LINES_SQL = EDGES_SQL

LINK_ADJACENCY_LISTS_SQL = f"""
WITH e AS ({EDGES_SQL})
SELECT src, list_sort(list(dst)) AS neighbours, count(*) AS out_degree FROM e GROUP BY src
"""

LINK_VERTEX_DEGREES_SQL = f"""
WITH e AS ({EDGES_SQL})
SELECT vertex, count(*) AS degree FROM (SELECT src AS vertex FROM e UNION ALL SELECT dst FROM e) GROUP BY vertex
"""

LINK_EULER_TEST_SQL = f"""
WITH d AS ({LINK_VERTEX_DEGREES_SQL})
SELECT count(*) AS vertices, count(*) FILTER (WHERE degree % 2 = 1) AS odd_vertices,
       count(*) FILTER (WHERE degree % 2 = 1) = 0 AS all_even FROM d
"""

LINK_RANK_CONTRIBUTIONS_SQL = f"""
WITH e AS ({EDGES_SQL}), o AS (SELECT src, count(*) AS n FROM e GROUP BY src)
SELECT e.line_no, e.src, e.dst, 1.0 / o.n AS contribution FROM e JOIN o USING (src)
"""

LINK_PAGERANK_SQL = f"""
WITH e AS ({EDGES_SQL}), o AS (SELECT src, count(*) AS n FROM e GROUP BY src)
SELECT e.dst AS vertex, 0.15 + 0.85 * sum(1.0 / o.n) AS rank FROM e JOIN o USING (src) GROUP BY e.dst
"""


def _rounds_sql(rounds: int) -> str:
    steps = [f"r0 AS (SELECT src AS vertex, 1.0::DOUBLE AS rank FROM o)"]
    for i in range(1, rounds + 1):
        steps.append(
            f"r{i} AS (SELECT e.dst AS vertex, 0.15 + 0.85 * sum(r.rank / o.n) AS rank "
            f"FROM e JOIN o USING (src) JOIN r{i-1} r ON r.vertex = e.src GROUP BY e.dst)")
    return (f"WITH e AS ({EDGES_SQL}), o AS (SELECT src, count(*) AS n FROM e GROUP BY src), "
            + ", ".join(steps) + f" SELECT vertex, rank FROM r{rounds}")


LINK_PAGERANK_ROUNDS_SQL = _rounds_sql(FIXED_ROUNDS)
