"""Match each message with the earliest later one in the opposite direction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_DAY = 86_400_000_000


def with_replies(messages: DataFrame) -> DataFrame:
    """``messages(f, t, at)`` with ``replied``: when ``t`` first wrote to ``f`` after ``at``, else null.

    ``at`` counts microseconds.  The messages between two parties are put in
    order day by day, so a busy pair is spread over many tasks.  A summary with
    one row per pair and day gives the answers that come on a later day.
    """
    pair = ["a", "b"]
    placed = messages.select("f", "t", "at", F.least("f", "t").alias("a"), F.greatest("f", "t").alias("b"),
                             F.floor(F.col("at") / _DAY).alias("day"), (F.col("f") < F.col("t")).alias("up"))
    # In descending order, the rows before a message are those sent after it.
    later = Window.partitionBy(*pair, "day").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    later_days = Window.partitionBy(*pair).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    first_up, first_down = F.min(F.when(F.col("up"), F.col("at"))), F.min(F.when(~F.col("up"), F.col("at")))
    days = placed.groupBy(*pair, "day").agg(first_up.alias("first_up"), first_down.alias("first_down"))
    days = days.select(*pair, "day", F.min("first_up").over(later_days).alias("next_up"), F.min("first_down").over(later_days).alias("next_down"))
    same_day = placed.withColumn("later_up", first_up.over(later)).withColumn("later_down", first_down.over(later))
    replied = F.when(F.col("up"), F.coalesce("later_down", "next_down")).otherwise(F.coalesce("later_up", "next_up"))
    return same_day.join(days, [*pair, "day"]).select("f", "t", "at", replied.alias("replied"))
