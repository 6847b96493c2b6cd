"""Implicit-feedback alternating least squares, isolated per group, on DataFrames.

Model (Hu, Koren and Volinsky, ICDM 2008): preference p = 1 for every
observed (user, item) with confidence c = 1 + alpha * r, and p = 0 with
confidence 1 elsewhere *within the same group*.  Each half-step solves, for
every user u of group g,

    (Y_g' Y_g + sum_{i in u} alpha r_ui y_i y_i' + reg n_u I) x_u = sum_{i in u} (1 + alpha r_ui) y_i

The group Gram matrix ``Y_g' Y_g`` and the per-user sums are plain column
sums over ``k (k + 1) / 2`` products, computed by Spark aggregations that
pre-reduce on the map side, so a user with a very long history never lands
whole in one task.  The small ``k x k`` systems are solved in batches by a
vectorised pandas UDF.  The group (tenant) is part of every key: a group's
factors depend only on its own rows.

Top-k recommendation scores every item of the group for every user, which
the exact top-k of a factor model needs.  Users and items of each group are
cut into blocks of at most about ``block`` members; each task multiplies one
user block by one item block and keeps only the k best per user, and a
final ranked window keeps the k best over all item blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .recommend import top_n


def _pairs(k: int) -> list[tuple[int, int]]:
    return [(a, b) for a in range(k) for b in range(a, k)]


def _init_factors(df: DataFrame, group: str, ident: str, k: int, seed: int) -> DataFrame:
    ids = df.select(group, ident).distinct()
    cols = [(F.pmod(F.xxhash64(F.col(group), F.col(ident), F.lit(seed), F.lit(j)), F.lit(10007)) / 10007.0
             * 0.1 + 0.01).alias(f"f{j}") for j in range(k)]
    return ids.select(group, ident, *cols)


def _solver(k: int, reg: float):
    iu = np.triu_indices(k)

    @F.pandas_udf("array<double>")
    def solve(gram: pd.Series, stats: pd.Series, lin: pd.Series, n: pd.Series) -> pd.Series:
        g = np.stack(gram.to_numpy()) + np.stack(stats.to_numpy())
        m = g.shape[0]
        a = np.zeros((m, k, k))
        a[:, iu[0], iu[1]] = g
        a[:, iu[1], iu[0]] = g
        a += (reg * np.maximum(n.to_numpy(dtype=float), 1.0))[:, None, None] * np.eye(k)[None, :, :]
        b = np.stack(lin.to_numpy())
        x = np.linalg.solve(a, b[:, :, None])[:, :, 0]
        return pd.Series(list(x))

    return solve


def _half_step(ratings: DataFrame, fixed: DataFrame, group: str, own: str, other: str,
               k: int, reg: float, alpha: float) -> DataFrame:
    pairs = _pairs(k)
    gram = fixed.groupBy(group).agg(
        F.array(*[F.sum(F.col(f"f{a}") * F.col(f"f{b}")) for a, b in pairs]).alias("gram"))
    j = ratings.join(fixed, [group, other])
    c = F.lit(alpha) * F.col("r")
    stats = j.groupBy(group, own).agg(
        F.array(*[F.sum(c * F.col(f"f{a}") * F.col(f"f{b}")) for a, b in pairs]).alias("stats"),
        F.array(*[F.sum((F.lit(1.0) + c) * F.col(f"f{a}")) for a in range(k)]).alias("lin"),
        F.count(F.lit(1)).alias("n"))
    solved = stats.join(gram, group).select(
        group, own, _solver(k, reg)(F.col("gram"), F.col("stats"), F.col("lin"), F.col("n")).alias("x"))
    return solved.select(group, own, *[F.col("x")[j].alias(f"f{j}") for j in range(k)])


def fit(ratings: DataFrame, group: str, user: str, item: str, rating: str, rank: int = 8,
        iterations: int = 5, reg: float = 0.5, alpha: float = 1.0, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Train per-group implicit ALS; returns (user factors, item factors) with columns ``f0..f{rank-1}``.

    Ratings must be positive; repeated (user, item) rows should be summed beforehand.
    """
    spark = ratings.sparkSession
    ensure_checkpoint_dir(spark)
    r = ratings.select(F.col(group), F.col(user), F.col(item), F.col(rating).cast("double").alias("r"))
    r = r.checkpoint(eager=True)
    items = _init_factors(r, group, item, rank, seed)
    users = None
    for _ in range(iterations):
        users = _half_step(r, items, group, user, item, rank, reg, alpha).checkpoint(eager=True)
        items = _half_step(r, users, group, item, user, rank, reg, alpha).checkpoint(eager=True)
    return users, items


def recommend(subjects: DataFrame, candidates: DataFrame, group: str, subject: str, candidate: str,
              n: int = 10, block: int = 512) -> DataFrame:
    """For every subject, the ``n`` candidates of its group with the highest factor dot product.

    Returns ``(group, subject, rank, candidate, score)``; ties go to the
    smaller candidate id.  Subject and candidate ids keep their types.

    Each group's subjects and candidates are hashed into blocks of about
    ``block`` members.  Every subject block is copied once per candidate
    block of its group and vice versa, and the copies meet on the key
    (group, subject block, candidate block), so each block pair is its own
    join key and a large group spreads over many tasks.  A task holds one
    block pair at a time.
    """
    factors = [c for c in subjects.columns if c.startswith("f") and c[1:].isdigit()]
    ns = subjects.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("_n_sb"))
    nc = candidates.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("_n_cb"))
    counts = ns.join(nc, group)

    def copies(df: DataFrame, ident: str, own: str, other: str) -> DataFrame:
        return df.join(counts, group).select(
            F.col(group).alias(group), F.pmod(F.xxhash64(ident), f"_n_{own}").cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(f"_n_{other}") - 1)).alias(other), F.col(ident).alias("id"), *(F.col(f).alias(f) for f in factors))

    def score(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        s_mat, c_mat = (np.column_stack([t[f].to_numpy() for f in factors]) for t in (left, right))
        sc = s_mat @ c_mat.T
        keep = min(n, sc.shape[1])
        idx = np.argpartition(-sc, keep - 1, axis=1)[:, :keep] if keep < sc.shape[1] else \
            np.tile(np.arange(sc.shape[1]), (sc.shape[0], 1))
        rows, cols = np.repeat(np.arange(sc.shape[0]), keep), idx.reshape(-1)
        return pa.table({group: pa.repeat(key[0], len(rows)), subject: left["id"].take(pa.array(rows)),
                         candidate: right["id"].take(pa.array(cols)), "score": sc[rows, cols]})

    keys = [group, "sb", "cb"]
    kinds = dict(subjects.dtypes) | dict(candidates.dtypes)
    scored = (copies(subjects, subject, "sb", "cb").groupBy(*keys).cogroup(copies(candidates, candidate, "cb", "sb").groupBy(*keys))
              .applyInArrow(score, f"{group} {kinds[group]}, {subject} {kinds[subject]}, {candidate} {kinds[candidate]}, score double"))
    ranked = top_n(scored, [group, subject], [F.col("score").desc(), F.col(candidate)], n)
    return ranked.select(group, subject, F.col("rank").cast("int").alias("rank"), candidate, "score")
