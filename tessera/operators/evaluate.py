"""Measure recommenders offline, per tenant, on transactions that they have not seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .recommend import TENANT, interaction_counts, user_recommendations

USER = [TENANT, "user_id"]
USER_ITEM = [*USER, "item_id"]


def hold_out_latest(tx: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split transactions in training rows and one held-out item per tested user.

    Tested are users with two or more items; held out is the item of their
    latest transaction, with all their transactions on it.
    """
    latest = F.max_by("item_id", F.struct("uploaded_at", "transaction_id"))
    held = (tx.groupBy(*USER).agg(latest.alias("item_id"), F.min("item_id").alias("_low"), F.max("item_id").alias("_high"))
            .where("_low < _high").select(*USER_ITEM))
    return tx.join(held, USER_ITEM, "left_anti"), held


def popular_hits(train: DataFrame, held: DataFrame, n: int) -> DataFrame:
    """Held-out items among the ``n`` most popular items that are new to their user.

    An item is in that list if fewer than ``n`` more popular ones are new to
    the user, so its rank and the ranks of the user's own items decide, and no
    list is built.
    """
    seen = train.select(*USER_ITEM).distinct()
    order = Window.partitionBy(TENANT).orderBy(F.desc("users"), "item_id")
    ranks = seen.groupBy(TENANT, "item_id").agg(F.count("*").alias("users")).select(TENANT, "item_id", F.row_number().over(order).alias("rank"))
    places = held.join(ranks, [TENANT, "item_id"])
    own = seen.join(ranks, [TENANT, "item_id"]).select(*USER, F.col("rank").alias("own_rank"))
    ahead = places.join(own, USER, "left").groupBy(*USER_ITEM, "rank").agg(F.count_if(F.col("own_rank") < F.col("rank")).alias("known"))
    return ahead.where(F.col("rank") - F.col("known") <= n).select(*USER_ITEM)


def holdout_hit_rates(tx: DataFrame, n: int = 10) -> DataFrame:
    """Per tenant, how many held-out items the recommender and plain popularity find in lists of ``n``."""
    train, held = hold_out_latest(tx)
    listed = user_recommendations(interaction_counts(train), n, users=held).select(*USER_ITEM, F.lit(1).alias("hit"))
    popular = popular_hits(train, held, n).withColumn("popular_hit", F.lit(1))
    return (held.join(listed, USER_ITEM, "left").join(popular, USER_ITEM, "left").groupBy(TENANT)
            .agg(F.count("*").alias("tested"), F.count("hit").alias("hits"), F.count("popular_hit").alias("popular_hits"))
            .withColumn("hit_rate", F.col("hits") / F.col("tested")))


def item_coverage(counts: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Per tenant, the share of its items that stand in at least one user's list."""
    listed = recommendations.select(TENANT, "item_id").distinct().withColumn("listed", F.lit(1))
    return (counts.select(TENANT, "item_id").distinct().join(listed, [TENANT, "item_id"], "left").groupBy(TENANT)
            .agg(F.count("*").alias("items"), F.count("listed").alias("listed")).withColumn("coverage", F.col("listed") / F.col("items")))
