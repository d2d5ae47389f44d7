"""To whom reassigned work flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskpulse.operators.numbering import stored_once
from taskpulse.operators.timeline import TASK_SPANS_CTE, task_history

#: Share of a person's rank that follows their handovers; the rest goes to everybody alike.
FOLLOWED = 0.85
#: Ranks are settled when one more step changes none by more than this.
PRECISION = 1e-8


def handovers(tasks: DataFrame, log: DataFrame) -> DataFrame:
    """``giver``, ``receiver`` and the number of ``handovers`` between them.

    A task is handed over where its owner differs from the last one it had.
    """
    owned = task_history(tasks, log).where(F.col("user_id").isNotNull()).select("id", "valid_from", "user_id")
    by_task = Window.partitionBy("id").orderBy(F.asc_nulls_first("valid_from"))
    steps = owned.select(F.lag("user_id").over(by_task).alias("giver"), F.col("user_id").alias("receiver"))
    return steps.where("giver <> receiver").groupBy("giver", "receiver").agg(F.count(F.lit(1)).alias("handovers"))


def handover_rank(tasks: DataFrame, log: DataFrame) -> DataFrame:
    """Everyone who gave or received a task, by how much work ends up with them (PageRank).

    ``rank`` averages 1. What givers hand on follows their handovers; the rest,
    with the ranks of those who never give, is spread evenly. Each step is a
    join and a sum over pairs of people, so it doesn't grow with the tasks, and
    its ranks are stored, so a lost executor costs one step. As there can be a
    hundred steps, people are joined by shuffles: broadcasts would pass through
    the driver anew each time.
    """
    pairs = stored_once(handovers(tasks, log), "handovers")
    sides = pairs.select(F.col("giver").alias("user_id"), F.col("handovers").alias("given"), F.lit(0).alias("received"))
    sides = sides.unionByName(
        pairs.select(F.col("receiver").alias("user_id"), F.lit(0).alias("given"), F.col("handovers").alias("received"))
    )
    people = stored_once(
        sides.groupBy("user_id").agg(F.sum("given").alias("given"), F.sum("received").alias("received")), "handover-people"
    )
    number = people.count()
    givers = people.select(F.col("user_id").alias("giver"), "given")
    shares = stored_once(
        pairs.join(givers.hint("merge"), "giver").select("giver", "receiver", (F.col("handovers") / F.col("given")).alias("share")),
        "handover-shares",
    )
    ranks, moving = people.withColumn("rank", F.lit(1.0)), number > 0
    while moving:
        followed = F.sum(FOLLOWED * F.col("share") * F.col("rank")).alias("followed")
        held = ranks.select(F.col("user_id").alias("giver"), "rank").hint("merge")
        passed = shares.join(held, "giver").groupBy("receiver").agg(followed).withColumnRenamed("receiver", "user_id")
        stepped = stored_once(
            ranks.join(passed.hint("merge"), "user_id", "left").na.fill(0.0, ["followed"]), "handover-ranks"
        )
        spread = 1 - stepped.agg(F.sum("followed")).first()[0] / number
        change = F.max(F.abs(F.col("followed") + spread - F.col("rank")))
        moving = stepped.agg(change).first()[0] > PRECISION
        ranks = stepped.select("user_id", "given", "received", (F.col("followed") + spread).alias("rank"))
    return ranks


# --- SQL statement of given and received, for tests --------------------------

HANDOVERS_SQL = (
    "WITH "
    + TASK_SPANS_CTE
    + """,
steps AS (
    SELECT lag(user_id) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST) AS giver, user_id AS receiver
    FROM spans WHERE op <> 'unlink' AND user_id IS NOT NULL
)
SELECT giver, receiver, count(*) AS handovers FROM steps WHERE giver <> receiver GROUP BY giver, receiver"""
)
