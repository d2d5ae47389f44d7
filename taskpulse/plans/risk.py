"""The chance that a task finishes after its deadline, learned from finished tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskpulse.functions.periods import ReportPeriods
from taskpulse.operators.numbering import stored_once
from taskpulse.operators.stages import DEFAULT_RULE, ClosingRule
from taskpulse.operators.tasks import counted_tasks
from taskpulse.sources.tables import TaskTables

#: Weeks allowed for a task are told apart up to this many; more count as this many.
MAX_WEEKS = 52
#: How many finished tasks the overall share of late ones weighs in each week's share.
PRIOR_TASKS = 5
#: One in so many finished tasks is held out to measure the estimate.
HOLD_OUT = 5


def delay_risk(tables: TaskTables, periods: ReportPeriods, rule: ClosingRule = DEFAULT_RULE) -> DataFrame:
    """``risk`` of finishing late for open tasks not yet due, and for held-out finished ones.

    What tells late tasks from others is the time allowed, from creation to
    deadline. The risk is the share of late tasks among the finished ones with
    as many weeks allowed, drawn towards the overall share where these are few.
    ``late`` says how a held-out task (id divisible by 5) ended. Without any
    finished task to learn from, every risk is one half.
    """
    weeks = F.floor(F.datediff("date_deadline", F.to_date("create_date")) / 7)
    # A deadline before the creation is week -1; a missing creation time is week -2.
    allowed = F.coalesce(F.greatest(F.least(weeks, F.lit(MAX_WEEKS)), F.lit(-1)), F.lit(-2)).cast("bigint")
    finished_at = F.col("date_last_stage_update")
    dated = stored_once(
        counted_tasks(tables, rule, whole_rows=True)
        .where(F.col("date_deadline").isNotNull())
        .select("id", "user_id", "project_id", "date_deadline", "date_last_stage_update", "is_closed", allowed.alias("weeks")),
        "dated-tasks",
    )
    finished = dated.where(F.col("is_closed") & (finished_at < periods.midnight)).withColumn(
        "late", F.to_date(finished_at) > F.col("date_deadline")
    )
    held_out = F.col("id") % HOLD_OUT == 0
    seen = finished.where(~held_out).groupBy("weeks").agg(
        F.count(F.lit(1)).alias("tasks"), F.count_if("late").alias("late_tasks")
    )
    # One row, joined to the at most 55 rows of weeks.
    overall = seen.agg(F.coalesce(F.sum("late_tasks") / F.sum("tasks"), F.lit(0.5)).alias("share"))
    every = tables.task_rows.sparkSession.range(-2, MAX_WEEKS + 1, 1, 1).withColumnRenamed("id", "weeks")
    shares = every.join(seen, "weeks", "left").na.fill(0).join(F.broadcast(overall))
    risk = (F.col("late_tasks") + PRIOR_TASKS * F.col("share")) / (F.col("tasks") + PRIOR_TASKS)
    open_tasks = dated.where(~F.col("is_closed") & (F.col("date_deadline") >= periods.day))
    columns = ["id", "user_id", "project_id", "date_deadline", "late", "weeks"]
    asked = finished.where(held_out).select(columns).unionByName(
        open_tasks.withColumn("late", F.lit(None).cast("boolean")).select(columns)
    )
    return asked.join(F.broadcast(shares.select("weeks", risk.alias("risk"))), "weeks").drop("weeks")
