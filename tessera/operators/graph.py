"""Graph operators over an edge DataFrame ``(src, dst)`` with string vertex ids."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

log = logging.getLogger(__name__)


def out_degrees(edges: DataFrame) -> DataFrame:
    """``(src, out_degree)``: number of edges leaving each vertex, parallels counted."""
    return edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """Out-neighbours of each source, duplicates kept, sorted as text."""
    return edges.groupBy("src").agg(
        F.array_sort(F.collect_list("dst")).alias("neighbours"),
        F.count(F.lit(1)).alias("out_degree"))


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """Undirected degree: occurrences of a vertex at either end; a self-loop adds 2."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("vertex"))
    return ends.groupBy("vertex").agg(F.count(F.lit(1)).alias("degree"))


def degree_parity(edges: DataFrame) -> DataFrame:
    """One row: vertices, odd_vertices and whether every degree is even (connectivity is not checked)."""
    d = vertex_degrees(edges)
    return d.agg(
        F.count(F.lit(1)).alias("vertices"),
        F.count_if(F.col("degree") % 2 == 1).alias("odd_vertices"),
    ).select("vertices", "odd_vertices", (F.col("odd_vertices") == 0).alias("all_even"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every vertex, whatever the direction of its edges: ``(vertex, component)``.

    ``component`` is the smallest vertex id of the component, as text.  In
    turns, every vertex links its larger neighbours, and then its smaller ones,
    to the smallest vertex it knows (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014).  Distances shrink fast, so that a long chain
    takes few rounds, and the number of links never grows.  Each round ends in
    a reliable checkpoint.  Vertices that only link to themselves are their own
    component.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    vertices = edges.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()
    links = edges.where("src <> dst").select(F.greatest("src", "dst").alias("v"), F.least("src", "dst").alias("w")).distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select("w", "v"))
        smallest = both.groupBy("v").agg(F.min("w").alias("m")).select("v", F.least("v", "m").alias("m"))
        larger = both.join(smallest, "v").where("w > v").select(F.col("w").alias("v"), F.col("m").alias("w")).distinct()
        smallest = larger.groupBy("v").agg(F.min("w").alias("m"))
        links = (larger.join(smallest, "v").where("w <> m").select(F.col("w").alias("v"), F.col("m").alias("w"))
                 .union(smallest).distinct().checkpoint())
        # Equal counts and checksums of two rounds: every vertex links straight to its component.
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("v", "w")), F.sum(F.xxhash64("w", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return vertices.join(links.withColumnRenamed("v", "vertex"), "vertex", "left").select("vertex", F.coalesce("w", "vertex").alias("component"))
        before = state


def component_trails(edges: DataFrame) -> DataFrame:
    """Per component: its size, and whether one walk can use every edge exactly once.

    Such a walk returns to its start (``circuit``) if every degree is even, and
    does not (``path``) if exactly two are odd.
    """
    return (vertex_degrees(edges).join(connected_components(edges), "vertex").groupBy("component")
            .agg(F.count("*").alias("vertices"), (F.sum("degree") / 2).cast("long").alias("edges"), F.count_if(F.col("degree") % 2 == 1).alias("odd_vertices"))
            .withColumn("trail", F.when(F.col("odd_vertices") == 0, "circuit").when(F.col("odd_vertices") == 2, "path").otherwise("none")))


def rank_contributions(edges: DataFrame, ranks: DataFrame | None = None) -> DataFrame:
    """Rank sent along each edge: source rank divided by its out-degree.

    Without ``ranks`` every source holds 1.0 (the first round).  Edges keep all
    their other columns.
    """
    deg = out_degrees(edges)
    e = edges.join(deg, "src")
    if ranks is None:
        return e.withColumn("contribution", F.lit(1.0) / F.col("out_degree")).drop("out_degree")
    r = ranks.select(F.col("vertex").alias("src"), "rank")
    return (e.join(r, "src")
            .withColumn("contribution", F.col("rank") / F.col("out_degree"))
            .drop("out_degree", "rank"))


def _edge_shares(edges: DataFrame, partitions: int, block_rows: int) -> tuple[DataFrame, DataFrame]:
    """Parallel edges collapsed to one row with the share of the source's out-edges they carry.

    A source with more than ``block_rows`` distinct targets is hot: its rows
    are spread over ``ceil(targets / block_rows)`` blocks by a hash of the
    target, so no task has to carry all of its out-edges.  Returns the shares
    ``(src, blk, dst, share)`` partitioned by ``(src, blk)`` and the hot
    sources ``(src, nblk)``.
    """
    per_pair = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult"))
    per_src = per_pair.groupBy("src").agg(F.sum("mult").alias("out_degree"),
                                          F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("nblk"))
    shares = (per_pair.join(per_src, "src")
              .select("src", F.pmod(F.xxhash64("dst"), F.col("nblk")).cast("int").alias("blk"), "dst",
                      (F.col("mult") / F.col("out_degree")).alias("share")))
    hot = per_src.where(F.col("nblk") > 1).select("src", "nblk")
    return shares, hot


def _rank_round(shares: DataFrame, hot: DataFrame | None, ranks: DataFrame, damping: float) -> DataFrame:
    """One round as one join and one aggregation: ``(vertex, rank, change)`` for every vertex old or new.

    Each rank row meets its out-edges in a single left join (a hot source's
    rank is copied once per block of its edges).  Every joined row sends
    ``rank * share`` to the edge's target and returns the same amount to its
    source; a source's shares sum to 1, so the returned parts add up to its
    previous rank (a vertex without out-edges returns its whole rank).  One
    shuffle on the vertex, with map-side partial sums, then yields the new
    rank (null when nothing arrived) and the change against the previous
    round.
    """
    if hot is None:
        r = ranks.withColumn("nblk", F.lit(None).cast("int"))
        j = r.join(shares, r["vertex"] == shares["src"], "left")
    else:
        r = (ranks.join(hot, ranks["vertex"] == hot["src"], "left").drop("src")
             .withColumn("rblk", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("nblk"), F.lit(1)) - 1))))
        j = r.join(shares, (r["vertex"] == shares["src"]) & (r["rblk"] == shares["blk"]), "left")
    none = F.lit(None).cast("double")
    back = F.coalesce(F.col("share"), F.when(F.col("nblk").isNull(), F.lit(1.0)).otherwise(F.lit(0.0)))
    parts = F.array(
        F.struct(F.col("dst").alias("v"), (F.col("rank") * F.col("share")).alias("c"), none.alias("o")),
        F.struct(F.col("vertex").alias("v"), none.alias("c"), (F.col("rank") * back).alias("o")))
    flows = j.select(F.explode(parts).alias("p")).where(F.col("p.v").isNotNull()).select("p.*")
    g = flows.groupBy(F.col("v").alias("vertex")).agg(F.sum("c").alias("received"), F.sum("o").alias("old"))
    rank = F.when(F.col("received").isNotNull(), F.lit(1.0 - damping) + F.lit(damping) * F.col("received"))
    return g.select("vertex", rank.alias("rank"),
                    F.abs(F.coalesce(rank, F.lit(0.0)) - F.coalesce(F.col("old"), F.lit(0.0))).alias("change"))


def pagerank(edges: DataFrame, rounds: int = 1, damping: float = 0.85,
             tolerance: float | None = None, check_every: int = 4,
             block_rows: int = 100_000) -> tuple[DataFrame, int]:
    """Unnormalised PageRank: ``rank(v) = (1 - d) + d * sum(rank(s) / out(s))``.

    Every vertex with an out-edge starts at 1.0.  Each round only vertices
    holding a rank send it, and the new rank set is exactly the vertices that
    receive something; rank reaching a vertex without out-edges is lost.
    Parallel edges count separately.

    With ``tolerance`` the loop stops after the first round whose largest
    absolute change is below it (a vertex present in only one of the two
    rounds counts its whole rank), or after ``rounds`` rounds.  Returns the
    final ranks ``(vertex, rank)`` and the number of rounds run.

    The edge shares are cached once, partitioned by source (a source with
    more than ``block_rows`` targets is spread over several blocks).  Each round is
    one join and one aggregation that yields the new ranks and their changes
    together, and is checkpointed reliably: the next round starts from a
    one-node plan (plan analysis would otherwise grow with every round) and
    a lost executor costs at most one round.  Only the rank table is
    written, never the edges.  The changes of ``check_every`` rounds are
    read together by one small job; rounds past the first one under the
    tolerance are discarded.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares, hot = _edge_shares(edges, parts, block_rows)
    hot = hot.persist(StorageLevel.MEMORY_AND_DISK)
    if hot.limit(1).collect():
        shares = shares.repartition(parts, "src", "blk")
    else:
        hot = None
        shares = shares.repartition(parts, "src")
    shares = shares.persist(StorageLevel.MEMORY_AND_DISK)
    ranks = (shares.select(F.col("src").alias("vertex")).distinct()
             .withColumn("rank", F.lit(1.0)))
    done = 0
    pending: list[tuple[int, DataFrame]] = []
    while done < rounds:
        r = done + 1
        step = _rank_round(shares, hot, ranks, damping).checkpoint(eager=True)
        ranks = step.where(F.col("rank").isNotNull()).select("vertex", "rank")
        done = r
        if tolerance is None:
            continue
        pending.append((r, step))
        if len(pending) < check_every and r < rounds:
            continue
        changes = None
        for pr, ps in pending:
            c = ps.agg(F.max("change").alias("d")).withColumn("round", F.lit(pr))
            changes = c if changes is None else changes.unionByName(c)
        stop = None
        for row in sorted(changes.collect(), key=lambda x: x["round"]):
            d = 0.0 if row["d"] is None else row["d"]
            log.info("pagerank round %d: largest change %.3g", row["round"], d)
            if d < tolerance:
                stop = row["round"]
                break
        if stop is not None:
            chosen = next(ps for pr, ps in pending if pr == stop)
            return chosen.where(F.col("rank").isNotNull()).select("vertex", "rank"), stop
        pending = []
    return ranks, done
