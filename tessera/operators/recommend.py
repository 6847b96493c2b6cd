"""Item-to-item collaborative filtering, per tenant, on interaction counts.

Inputs are count tables ``(tenant_id, user_id, item_id, score)``.  The tenant
is part of every key, so tenants never mix and a single plan serves all of
them.  Similarity is the cosine of two items' count vectors over users
(Sarwar et al., WWW 2001):

    sim(i, j) = sum_u c(u,i) c(u,j) / (|c(., i)| |c(., j)|)

Dot products are summed from exact integer products and divided once, so
the result does not depend on the order rows arrive in.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TENANT = "tenant_id"
# Items of a tenant in one block, and interaction counts in one block: about so many at most.
BLOCK_ITEMS, BLOCK_COUNTS = 1024, 2_000_000
# Users whose scores for one block of items are added up together: about so many at most.
BLOCK_USERS = 16_384
# Products of counts, and users of one item, that are held at a time.
PRODUCTS_AT_ONCE, USERS_AT_ONCE = 1 << 21, 1024


def interaction_counts(tx: DataFrame, tenant: str = TENANT, user: str = "user_id",
                       item: str = "item_id") -> DataFrame:
    """``(tenant, user, item, score)``: 1.0 per transaction, rows with a null user or item ignored."""
    return (tx.where(F.col(user).isNotNull() & F.col(item).isNotNull())
            .groupBy(tenant, user, item)
            .agg(F.count(F.lit(1)).cast("double").alias("score")))


def top_n(df: DataFrame, group: list[str], order: list, n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group under ``order`` (a total order), numbered from 1.

    ``row_number() <= n`` lets Spark insert a partial group limit before the
    shuffle, so at most ``n`` rows per group and task cross the network.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def _item_blocks(counts: DataFrame, block_rows: int) -> DataFrame:
    """Per tenant, the number of blocks that its items are cut into."""
    return counts.groupBy(TENANT).agg(F.ceil(F.greatest(
        F.approx_count_distinct("item_id") / block_rows, F.count("*") / BLOCK_COUNTS, F.lit(1))).cast("int").alias("blocks"))


def _coded(column: pa.ChunkedArray | pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct values of a column, ascending, and the place of each row's value among them."""
    coded = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).dictionary_encode()
    order = pc.sort_indices(coded.dictionary)
    place = np.empty(len(order), dtype=np.int64)
    place[order.to_numpy()] = np.arange(len(order))
    return coded.dictionary.take(order), place[coded.indices.to_numpy()]


def _rounded(x: np.ndarray) -> np.ndarray:
    """Millionths, halves of the decimal text rounded up as Spark's ``round`` does."""
    scaled = x * 1e6 + 0.5
    whole = np.floor(scaled)
    near = np.flatnonzero(np.abs(scaled - np.rint(scaled)) < 1e-4 + scaled * 1e-15)
    values, which = np.unique(x[near], return_inverse=True)
    exact = [float(Decimal(repr(v)).scaleb(6).to_integral_value(ROUND_HALF_UP)) for v in values.tolist()]
    whole[near] = np.array(exact, dtype=float)[which]
    return whole


def _best(scores: np.ndarray, n: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``n`` best positive scores of each row (all without ``n``), best first, ties by column."""
    wanted = scores > 0
    if n is not None and n < scores.shape[1]:
        # What rounds to the same value as the last one wanted stays in.
        wanted &= scores >= np.partition(scores, -n, axis=1)[:, [-n]] - 2e-6
    rows, columns = np.nonzero(wanted)
    order = np.lexsort((columns, -_rounded(scores[rows, columns]), rows))
    rows, columns = rows[order], columns[order]
    if n is not None:
        first = np.arange(len(rows)) - np.searchsorted(rows, rows) < n
        rows, columns = rows[first], columns[first]
    return rows, columns


def _dot_products(left: tuple, right: tuple, shape: tuple[int, int]) -> np.ndarray:
    """Sums over common users of the products of counts; each side is (user, item place, count), the right one sorted by user."""
    (lu, li, lc), (ru, ri, rc) = left, right
    start = np.searchsorted(ru, lu)
    partners = np.searchsorted(ru, lu, "right") - start
    dots = np.zeros(shape[0] * shape[1])
    steps = np.flatnonzero(np.diff(np.cumsum(partners) // PRODUCTS_AT_ONCE, prepend=0))
    for part in np.split(np.arange(len(lu)), steps):
        k = partners[part]
        own = np.repeat(part, k)
        other = np.arange(len(own)) + np.repeat(start[part] - np.cumsum(k) + k, k)
        dots += np.bincount(li[own] * shape[1] + ri[other], lc[own] * rc[other], len(dots))
    return dots.reshape(shape)


def _block_similarities(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
    """The dot products of the items of two blocks, in one row; none if no user has items of both."""
    tenant, a, b = key
    n = left.num_rows
    users = _coded(pa.chunked_array(left["user_id"].chunks + right["user_id"].chunks, left["user_id"].type))[1]
    sides = []
    for table, user in ((left, users[:n]), (right, users[n:])):
        items, item = _coded(table["item_id"])
        count = table["score"].to_numpy()
        order = np.argsort(user, kind="stable")
        sides.append((items, np.sqrt(np.bincount(item, count * count, len(items))), (user[order], item[order], count[order])))
    (rows, row_norms, x), (columns, column_norms, y) = sides
    dots = _dot_products(x, y, (len(rows), len(columns)))
    if a == b:
        np.fill_diagonal(dots, 0)
    kind, packed = _packed(dots)
    return pa.table({TENANT: [tenant], "a": pa.array([a], pa.int32()), "b": pa.array([b], pa.int32()),
                     "items": _one_list(rows), "norms": _one_list(pa.array(row_norms)),
                     "others": _one_list(columns), "other_norms": _one_list(pa.array(column_norms)),
                     "kind": [kind], "dots": pa.array([packed], pa.binary())}).slice(0, int(dots.any()))


def _one_list(values: pa.Array) -> pa.Array:
    """A column of one row that lists all the values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _packed(dots: np.ndarray) -> tuple[str, bytes]:
    """Numbers compressed in the smallest type that holds them all exactly, and that type."""
    top = dots.max(initial=0)
    whole = top < 2 ** 32 and (dots == np.floor(dots)).all()
    kind = np.min_scalar_type(int(top)) if whole else dots.dtype
    return kind.str, pa.compress(dots.astype(kind).tobytes(), "zstd", asbytes=True)


def _unpacked(pair: dict) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """The items of two blocks and the similarities between them, from a row of :func:`item_similarities`."""
    items, others = pair["items"].values, pair["others"].values
    shape, kind = (len(items), len(others)), np.dtype(pair["kind"].as_py())
    dots = np.frombuffer(pa.decompress(pair["dots"].as_buffer(), shape[0] * shape[1] * kind.itemsize, "zstd"), kind).reshape(shape)
    return items, others, dots / (pair["norms"].values.to_numpy()[:, None] * pair["other_norms"].values.to_numpy())


def item_similarities(counts: DataFrame, block_rows: int = BLOCK_ITEMS) -> DataFrame:
    """The similarities of all items that share a user, one row for each two blocks of a tenant's items.

    Each tenant's items are cut into blocks of about ``block_rows``.  Two blocks
    of items meet in one group with the counts of their users, which sums their
    dot products in place, so no pair of items is shuffled once per user.  A row
    ``(tenant_id, a, b, items, norms, others, other_norms, kind, dots)`` holds the
    items of both blocks with the norms of their counts, and all dot products
    compressed.  These are small whole numbers: about a byte for each pair of
    items, where a list of similar items would take sixteen.
    """
    kinds = dict(counts.dtypes)
    block = F.pmod(F.xxhash64("item_id"), F.col("blocks")).cast("int")
    c = (counts.join(_item_blocks(counts, block_rows), TENANT)
         .select(TENANT, "user_id", "item_id", F.col("score").cast("double").alias("score"), "blocks", block.alias("block")))
    left = c.select(TENANT, F.col("block").alias("a"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("b"), "user_id", "item_id", "score")
    right = c.select(F.explode(F.sequence(F.lit(0), "block")).alias("a"), F.col("block").alias("b"),
                     *(F.col(x).alias(x) for x in (TENANT, "user_id", "item_id", "score")))
    met = left.groupBy(TENANT, "a", "b").cogroup(right.groupBy(TENANT, "a", "b"))
    return met.applyInArrow(_block_similarities, f"{TENANT} {kinds[TENANT]}, a int, b int, items array<{kinds['item_id']}>, norms array<double>, "
                                                 f"others array<{kinds['item_id']}>, other_norms array<double>, kind string, dots binary")


def _rows(table: pa.Table | pa.RecordBatch) -> Iterator[dict]:
    """The rows of a table, their values still in Arrow."""
    return (dict(zip(table.column_names, values)) for values in zip(*table.columns))


def _most_similar(n: int):
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The ``n`` most similar items of each item of two blocks in the other block."""
        for pair in (row for batch in batches for row in _rows(batch)):
            items, others, sims = _unpacked(pair)
            for mine, found, m in ((items, others, sims), (others, items, sims.T))[:1 if pair["a"] == pair["b"] else 2]:
                r, c = _best(m, n)
                yield pa.RecordBatch.from_pydict({TENANT: pa.repeat(pair[TENANT], len(r)), "item_id": mine.take(pa.array(r)),
                                                  "other_id": found.take(pa.array(c)), "sim": m[r, c]})

    return first


def similar_items(counts: DataFrame, n: int = 10, sims: DataFrame | None = None) -> DataFrame:
    """For each tenant and item, its ``n`` most similar items.

    Ranked by similarity rounded to 6 decimals (descending), then item id;
    ``score`` keeps the unrounded similarity.
    """
    s = sims if sims is not None else item_similarities(counts)
    kinds = dict(counts.dtypes)
    first = s.mapInArrow(_most_similar(n), f"{TENANT} {kinds[TENANT]}, item_id {kinds['item_id']}, other_id {kinds['item_id']}, sim double")
    ranked = top_n(first, [TENANT, "item_id"], [F.round("sim", 6).desc(), F.col("other_id")], n)
    return ranked.select(TENANT, "item_id", F.col("rank").cast("int").alias("rank"),
                         F.col("other_id").alias("similar_item_id"), F.col("sim").alias("score"))


def _block_scores(n: int):
    def best_unseen(key: tuple, mine: pa.Table, links: pa.Table) -> pa.Table:
        """The ``n`` best items of one block that are new to each of some users."""
        users, user = _coded(mine["user_id"])
        count = mine["score"].to_numpy()
        items, scores = mine["item_id"].slice(0, 0), np.zeros((len(users), 0))
        for pair in _rows(links.sort_by([("a", "ascending"), ("b", "ascending")]) if len(users) else links.slice(0, 0)):
            known, items, sims = _unpacked(pair)
            if pair["b"] != key[2]:
                known, items, sims = items, known, sims.T
            if not scores.size:
                scores = np.zeros((len(users), len(items)))
            item = pc.fill_null(pc.index_in(mine["item_id"], known), -1).to_numpy()
            order = np.argsort(item, kind="stable")
            bounds = np.searchsorted(item[order], np.arange(len(known) + 1))
            for i, similar in enumerate(np.ascontiguousarray(sims)):
                for at in range(bounds[i], bounds[i + 1], USERS_AT_ONCE):
                    own = order[at:min(at + USERS_AT_ONCE, bounds[i + 1])]
                    scores[user[own]] += count[own][:, None] * similar
        seen = pc.fill_null(pc.index_in(mine["item_id"], items), -1).to_numpy()
        scores[user[seen >= 0], seen[seen >= 0]] = 0
        found = [(at + r, c) for at in range(0, len(users), USERS_AT_ONCE) for r, c in [_best(scores[at:at + USERS_AT_ONCE], n)]]
        r, c = (np.concatenate(x) if found else np.zeros(0, dtype=np.int64) for x in (list(zip(*found)) or [(), ()]))
        return pa.table({TENANT: pa.repeat(key[0], len(r)), "user_id": users.take(pa.array(r)), "item_id": items.take(pa.array(c)), "score": scores[r, c]})

    return best_unseen


def user_recommendations(counts: DataFrame, n: int = 10, sims: DataFrame | None = None,
                         block_rows: int = BLOCK_USERS, users: DataFrame | None = None) -> DataFrame:
    """For each tenant and user, the ``n`` best items the user has no interaction with.

    ``score(u, j) = sum over u's items i of c(u, i) * sim(i, j)``.  About
    ``block_rows`` users of a tenant meet the similarities to one block of its
    items in one group, which adds up their scores and keeps the ``n`` best
    unseen items of each user; only those are shuffled and ranked.  ``sims``
    are the :func:`item_similarities`, best stored beforehand if given.  With
    ``users``, keys ``(tenant_id, user_id)``, only these users get lists; the
    similarities come from all counts.
    """
    if sims is None:
        sims, blocks = item_similarities(counts), _item_blocks(counts, BLOCK_ITEMS)
    else:
        blocks = sims.groupBy(TENANT).agg((F.max("b") + 1).alias("blocks"))
    kinds = dict(counts.dtypes)
    if users is not None:
        counts = counts.join(users, [TENANT, "user_id"], "left_semi")
    parts = counts.groupBy(TENANT).agg(F.ceil(F.greatest(F.approx_count_distinct("user_id") / block_rows, F.lit(1))).cast("int").alias("parts"))
    mine = counts.join(blocks.join(parts, TENANT), TENANT).select(
        TENANT, F.pmod(F.xxhash64("user_id"), "parts").cast("int").alias("part"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        "user_id", "item_id", F.col("score").cast("double").alias("score"))
    links = sims.join(parts, TENANT).select(
        TENANT, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        F.explode(F.array_distinct(F.array("a", "b"))).alias("block"), *(c for c in sims.columns if c != TENANT))
    keys = [TENANT, "part", "block"]
    best = mine.groupBy(*keys).cogroup(links.groupBy(*keys)).applyInArrow(
        _block_scores(n), f"{TENANT} {kinds[TENANT]}, user_id {kinds['user_id']}, item_id {kinds['item_id']}, score double")
    ranked = top_n(best, [TENANT, "user_id"], [F.round("score", 6).desc(), F.col("item_id")], n)
    return ranked.select(TENANT, "user_id", F.col("rank").cast("int").alias("rank"), "item_id", "score")


def user_item_lists(counts: DataFrame) -> DataFrame:
    """Stand-in recommender output: each user's distinct items (ascending) and an empty list per item."""
    users = (counts.groupBy(TENANT, "user_id")
             .agg(F.array_sort(F.collect_set("item_id")).alias("items"))
             .select(TENANT, F.lit("user").alias("kind"), F.col("user_id").alias("subject_id"), "items"))
    items = (counts.select(TENANT, "item_id").distinct()
             .select(TENANT, F.lit("item").alias("kind"), F.col("item_id").alias("subject_id"),
                     F.array().cast("array<bigint>").alias("items")))
    return users.unionByName(items)


def popular_items(tx: DataFrame, n: int = 10) -> DataFrame:
    """Per tenant, the ``n`` items with the most distinct users (then transactions, then id)."""
    per_user = tx.groupBy(TENANT, "item_id", "user_id").agg(F.count(F.lit(1)).alias("t"))
    per_item = per_user.groupBy(TENANT, "item_id").agg(
        F.count(F.lit(1)).alias("users"), F.sum("t").alias("transactions"))
    ranked = top_n(per_item, [TENANT], [F.col("users").desc(), F.col("transactions").desc(),
                                        F.col("item_id")], n)
    return ranked.select(TENANT, F.col("rank").cast("int").alias("rank"), "item_id", "users", "transactions")
