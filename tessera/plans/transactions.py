"""Multi-tenant transaction jobs: keyed load, interaction counts and recommendations.

Every job reads the uploaded transactions, keeps the latest upload of each
transaction id and works with the tenant inside every key, so one plan
serves all tenants and no tenant's rows influence another's results.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import evaluate, recommend
from ..operators.keyed import latest_per_key
from ..operators.setops import union_tagged
from ..sources.tables import read_table
from ..store import Store

log = logging.getLogger(__name__)

# Recommendations kept per user and per item.
TOP_N = 10
# Relative standard deviation asked of the distinct-count sketches.
SKETCH_RSD = 0.01

TRANSACTION_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("tenant_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("uploaded_at", T.TimestampType()),
])
# Latest upload wins; ties go to the greater user, then item (nulls lowest).
UPLOAD_ORDER = ["uploaded_at", "user_id", "item_id"]


def uploaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions as uploaded, read with the declared schema."""
    raw = read_table(spark, data_dir, "transactions")
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TRANSACTION_SCHEMA])


def latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_per_key(uploaded(spark, data_dir), "transaction_id", UPLOAD_ORDER)


def counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.interaction_counts(latest_transactions(spark, data_dir))


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the keyed transaction table with the latest upload of each transaction id."""
    table = latest_transactions(spark, data_dir)
    store = Store.for_dataset(spark, data_dir)
    return store.replace("transactions_by_id", table.repartitionByRange("transaction_id"),
                         sort_within=["transaction_id"])


def tenant_interaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts(spark, data_dir)


def union_tagged_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-tenant interaction counts, tagged with the tenant; equal to keyed counting."""
    return counts(spark, data_dir).select("tenant_id", "user_id", "item_id", "score")


def distinct_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transactions").select("tenant_id").distinct()


def tenant_distinct_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct users and items per tenant (HyperLogLog++, about 1% error)."""
    tx = read_table(spark, data_dir, "transactions")
    return tx.groupBy("tenant_id").agg(
        F.approx_count_distinct("user_id", SKETCH_RSD).alias("users"),
        F.approx_count_distinct("item_id", SKETCH_RSD).alias("items"))


def tenant_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = latest_transactions(spark, data_dir).where(
        F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    return recommend.popular_items(tx, TOP_N)


def tenant_user_item_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.user_item_lists(counts(spark, data_dir))


def tenant_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.similar_items(counts(spark, data_dir), TOP_N)


def tenant_user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.user_recommendations(counts(spark, data_dir), TOP_N)


def tenant_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job: per-user and per-item top-10 tables, both emptied and refilled, read as one tagged result.

    The interaction counts and the similarity table are each computed once
    and checkpointed, since both result tables are built from them.  The
    similarities are stored as one compressed row per two blocks of items.
    """
    from ..session import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    c = counts(spark, data_dir).checkpoint(eager=True)
    sims = recommend.item_similarities(c).checkpoint(eager=True)
    per_item = recommend.similar_items(c, TOP_N, sims=sims).select(
        "tenant_id", F.col("item_id").alias("subject_id"), "rank",
        F.col("similar_item_id").alias("item_id"), "score")
    per_user = recommend.user_recommendations(c, TOP_N, sims=sims).select(
        "tenant_id", F.col("user_id").alias("subject_id"), "rank", "item_id", "score")
    store = Store.for_dataset(spark, data_dir)
    for name, df in (("recommendations_per_user", per_user), ("recommendations_per_item", per_item)):
        store.create_empty(name, df.schema)
    users = store.append("recommendations_per_user", per_user)
    items = store.append("recommendations_per_item", per_item)
    tagged = union_tagged({"user": users, "item": items}, "kind")
    return tagged.select("tenant_id", "kind", "subject_id", "rank", "item_id", "score")


def tenant_holdout_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the recommender finds each user's latest item when it has not seen it, next to plain popularity."""
    known = latest_transactions(spark, data_dir).where("user_id IS NOT NULL AND item_id IS NOT NULL")
    return evaluate.holdout_hit_rates(known, TOP_N)


def tenant_item_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of each tenant's items that the recommender ever lists."""
    c = counts(spark, data_dir)
    return evaluate.item_coverage(c, recommend.user_recommendations(c, TOP_N))


# DuckDB: latest upload per transaction id.
LATEST_SQL = """
SELECT transaction_id, tenant_id, user_id, item_id, uploaded_at FROM transactions
QUALIFY row_number() OVER (PARTITION BY transaction_id
  ORDER BY uploaded_at DESC NULLS LAST, user_id DESC NULLS LAST, item_id DESC NULLS LAST,
           tenant_id DESC NULLS LAST) = 1
"""
LOAD_TRANSACTIONS_SQL = LATEST_SQL

COUNTS_SQL = f"""
SELECT tenant_id, user_id, item_id, count(*)::DOUBLE AS score FROM ({LATEST_SQL})
WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL
"""
TENANT_INTERACTION_COUNTS_SQL = COUNTS_SQL
UNION_TAGGED_INTERACTIONS_SQL = COUNTS_SQL

DISTINCT_TENANTS_SQL = "SELECT DISTINCT tenant_id FROM transactions"

TENANT_TOP_ITEMS_SQL = f"""
WITH l AS (SELECT * FROM ({LATEST_SQL}) WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
i AS (SELECT tenant_id, item_id, count(DISTINCT user_id) AS users, count(*) AS transactions FROM l GROUP BY ALL)
SELECT tenant_id, CAST(rank AS INTEGER) AS rank, item_id, users, transactions FROM (
  SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY users DESC, transactions DESC, item_id) AS rank
  FROM i) WHERE rank <= 10
"""

TENANT_USER_ITEM_LISTS_SQL = f"""
WITH c AS ({COUNTS_SQL})
SELECT tenant_id, 'user' AS kind, user_id AS subject_id, list_sort(list(DISTINCT item_id)) AS items
FROM c GROUP BY tenant_id, user_id
UNION ALL
SELECT DISTINCT tenant_id, 'item', item_id, []::BIGINT[] FROM c
"""

_SIMS_CTE = f"""
c AS ({COUNTS_SQL}),
n AS (SELECT tenant_id, item_id, sqrt(sum(score * score)) AS norm FROM c GROUP BY ALL),
p AS (SELECT a.tenant_id, a.item_id AS i, b.item_id AS j, sum(a.score * b.score) AS dot
      FROM c a JOIN c b ON a.tenant_id = b.tenant_id AND a.user_id = b.user_id AND a.item_id < b.item_id
      GROUP BY ALL),
s AS (SELECT p.tenant_id, i, j, dot / (ni.norm * nj.norm) AS sim FROM p
      JOIN n ni ON ni.tenant_id = p.tenant_id AND ni.item_id = i
      JOIN n nj ON nj.tenant_id = p.tenant_id AND nj.item_id = j),
b AS (SELECT tenant_id, i AS item_id, j AS other_id, sim FROM s
      UNION ALL SELECT tenant_id, j, i, sim FROM s)
"""

TENANT_SIMILAR_ITEMS_SQL = f"""
WITH {_SIMS_CTE}
SELECT tenant_id, item_id, CAST(rank AS INTEGER) AS rank, other_id AS similar_item_id, sim AS score FROM (
  SELECT *, row_number() OVER (PARTITION BY tenant_id, item_id ORDER BY round(sim, 6) DESC, other_id) AS rank
  FROM b) WHERE rank <= 10
"""

_USER_RECS = """
cand AS (SELECT m.tenant_id, m.user_id, b.other_id AS item_id, sum(m.score * b.sim) AS score
         FROM c m JOIN b ON b.tenant_id = m.tenant_id AND b.item_id = m.item_id GROUP BY ALL),
un AS (SELECT * FROM cand WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.tenant_id = cand.tenant_id
       AND c.user_id = cand.user_id AND c.item_id = cand.item_id)),
ur AS (SELECT tenant_id, user_id, CAST(rank AS INTEGER) AS rank, item_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY tenant_id, user_id ORDER BY round(score, 6) DESC, item_id) AS rank
  FROM un) WHERE rank <= 10)
"""

TENANT_USER_RECOMMENDATIONS_SQL = f"WITH {_SIMS_CTE}, {_USER_RECS} SELECT * FROM ur"

TENANT_RECOMMENDATIONS_SQL = f"""
WITH {_SIMS_CTE}, {_USER_RECS},
ir AS (SELECT tenant_id, item_id, CAST(rank AS INTEGER) AS rank, other_id, sim FROM (
  SELECT *, row_number() OVER (PARTITION BY tenant_id, item_id ORDER BY round(sim, 6) DESC, other_id) AS rank
  FROM b) WHERE rank <= 10)
SELECT tenant_id, 'user' AS kind, user_id AS subject_id, rank, item_id, score FROM ur
UNION ALL
SELECT tenant_id, 'item', item_id, rank, other_id, sim FROM ir
"""


def tenant_als_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latent-factor model per tenant (implicit ALS on interaction counts); ten items per user."""
    from ..operators import als
    c = counts(spark, data_dir)
    users, items = als.fit(c, "tenant_id", "user_id", "item_id", "score")
    return als.recommend(users, items, "tenant_id", "user_id", "item_id", n=TOP_N)


TENANT_ITEM_COVERAGE_SQL = f"""
WITH {_SIMS_CTE}, {_USER_RECS},
i AS (SELECT DISTINCT tenant_id, item_id FROM c), u AS (SELECT DISTINCT tenant_id, item_id, 1 AS hit FROM ur)
SELECT tenant_id, count(*) AS items, count(hit) AS listed, count(hit) / count(*) AS coverage
FROM i LEFT JOIN u USING (tenant_id, item_id) GROUP BY tenant_id
"""

_TRAIN_COUNTS_SQL = "SELECT tenant_id, user_id, item_id, count(*)::DOUBLE AS score FROM train GROUP BY ALL"
TENANT_HOLDOUT_HIT_RATE_SQL = f"""
WITH l AS (SELECT * FROM ({LATEST_SQL}) WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
held AS (SELECT tenant_id, user_id, first(item_id ORDER BY uploaded_at DESC, transaction_id DESC) AS item_id
         FROM l GROUP BY tenant_id, user_id HAVING count(DISTINCT item_id) > 1),
train AS (SELECT l.* FROM l ANTI JOIN held USING (tenant_id, user_id, item_id)),
{_SIMS_CTE.replace(COUNTS_SQL, _TRAIN_COUNTS_SQL)}, {_USER_RECS},
popular AS (SELECT tenant_id, item_id, count(DISTINCT user_id) AS users FROM train GROUP BY ALL),
pr AS (SELECT h.tenant_id, h.user_id, p.item_id,
         row_number() OVER (PARTITION BY h.tenant_id, h.user_id ORDER BY users DESC, p.item_id) AS place
       FROM held h JOIN popular p USING (tenant_id)
       ANTI JOIN c ON c.tenant_id = h.tenant_id AND c.user_id = h.user_id AND c.item_id = p.item_id)
SELECT h.tenant_id, count(*) AS tested, count(ur.rank) AS hits, count(pr.place) AS popular_hits, count(ur.rank) / count(*) AS hit_rate
FROM held h LEFT JOIN ur USING (tenant_id, user_id, item_id)
LEFT JOIN (SELECT * FROM pr WHERE place <= 10) pr USING (tenant_id, user_id, item_id) GROUP BY h.tenant_id
"""
