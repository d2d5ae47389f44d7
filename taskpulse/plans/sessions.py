"""Bursts of work: when the tasks of each owner change, and for how long."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskpulse.operators.feed import lag_micros, task_log_dedup


def work_sessions(log: DataFrame, gap: dt.timedelta) -> DataFrame:
    """Each owner's changes in sessions between which nothing happens for longer than ``gap``.

    Changes are first compared within each owner's days. Only sessions that
    come within ``gap`` of midnight can go on in another day; their days are
    then compared with each other, and all others are complete where they are.
    So most changes stay with their owner's day, and a support login with a large share of all changes is
    spread over as many groups as it has days, which ``session_window``, with
    one group per owner, can't do.
    """
    limit = gap // dt.timedelta(microseconds=1)
    if limit < 1:
        raise ValueError("gap must be longer than 0")
    changes = (
        log.where(F.col("op").isin("create", "write") & F.col("user_id").isNotNull())
        .select("change_id", "task_id", "user_id", "write_date", F.to_date("write_date").alias("day"))
        .where(F.col("day").isNotNull())
    )
    changes = task_log_dedup(changes, "task_id", "user_id", "write_date", "day")
    whole_day = Window.partitionBy("user_id", "day")
    in_day = whole_day.orderBy("write_date", "change_id")
    pause = lag_micros(F.lag("write_date").over(in_day), F.col("write_date"))
    midnight, next_midnight = F.col("day").cast("timestamp_ntz"), F.date_add("day", 1).cast("timestamp_ntz")
    early = (F.col("begun") == 0) & (lag_micros(midnight, F.min("write_date").over(whole_day)) <= limit)
    late = (F.col("begun") == F.max("begun").over(whole_day)) & (
        lag_micros(F.max("write_date").over(whole_day), next_midnight) <= limit
    )
    placed = (
        changes.withColumn("begins", F.coalesce(pause > limit, F.lit(False)).cast("bigint"))
        .withColumn("begun", F.sum("begins").over(in_day))
        .withColumn("at_midnight", early | late)
    )
    open_ended = placed.where("at_midnight")
    days = open_ended.groupBy("user_id", "day").agg(
        F.min("write_date").alias("first"), F.max("write_date").alias("last"), F.max("begun").alias("within")
    )
    by_day = Window.partitionBy("user_id").orderBy("day")
    overnight = lag_micros(F.lag("last").over(by_day), F.col("first"))
    days = days.withColumn("begins", F.coalesce(overnight > limit, F.lit(True)).cast("bigint")).select(
        "user_id", "day", (F.sum(F.col("begins") + F.col("within")).over(by_day) - F.col("within")).alias("before")
    )
    joined = (
        open_ended.join(days, ["user_id", "day"])
        .groupBy("user_id", (F.col("before") + F.col("begun")).alias("session"))
        .agg(
            F.min("write_date").alias("started"),
            F.max("write_date").alias("ended"),
            F.count(F.lit(1)).alias("changes"),
            F.count_distinct("task_id").alias("tasks"),
        )
        .drop("session")
    )
    return _complete_sessions(placed.where("not at_midnight")).unionByName(joined)


def _complete_sessions(changes: DataFrame) -> DataFrame:
    """The sessions of ``changes``, told apart by ``user_id``, ``day`` and ``begun``.

    A sort by task counts the tasks with less memory than hash tables for
    distinct values, of which Spark would hold four beside the sorted changes.
    """
    session = Window.partitionBy("user_id", "day", "begun")
    by_task = session.orderBy(F.asc_nulls_last("task_id"))
    numbered = changes.withColumn("task", F.when(F.col("task_id").isNotNull(), F.dense_rank().over(by_task)))
    return numbered.select(
        # Under a new id for the owner, Spark sees that all sessions need the same shuffle.
        F.col("user_id").alias("user_id"),
        F.min("write_date").over(session).alias("started"),
        F.max("write_date").over(session).alias("ended"),
        F.count(F.lit(1)).over(session).alias("changes"),
        F.coalesce(F.max("task").over(session), F.lit(0)).cast("bigint").alias("tasks"),
        F.row_number().over(by_task).alias("place"),
    ).where("place = 1").drop("place")


# --- SQL statement of the same result, for tests -----------------------------

WORK_SESSIONS_SQL = """
WITH changes AS (
    SELECT DISTINCT change_id, task_id, user_id, write_date FROM project_task_log
    WHERE op IN ('create', 'write') AND user_id IS NOT NULL
),
marked AS (
    SELECT *, coalesce(write_date - lag(write_date) OVER w > INTERVAL {gap_minutes} MINUTE, true) AS begins
    FROM changes WINDOW w AS (PARTITION BY user_id ORDER BY write_date)
),
numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY write_date ROWS UNBOUNDED PRECEDING) AS session
    FROM marked
)
SELECT user_id, min(write_date) AS started, max(write_date) AS ended, count(*) AS changes,
       count(DISTINCT task_id) AS tasks
FROM numbered GROUP BY user_id, session"""
