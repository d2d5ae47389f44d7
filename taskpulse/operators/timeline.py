"""Each task's states over time, from its stored row and the change feed.

A task's versions are ordered as in :mod:`taskpulse.operators.feed`. They are
compared within the task by a window, which Spark sorts on disk where needed;
repeated deliveries, late arrivals and arrival order change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskpulse.operators.feed import VALUE_COLUMNS, task_log_dedup, task_versions


def task_history(tasks: DataFrame, log: DataFrame) -> DataFrame:
    """Every known state of each task with the span in which it held.

    ``valid_from`` is the version's time (NULL for a stored row without one)
    and ``valid_to`` that of the task's next version, or NULL. Of versions
    with equal times the last stands. A removal ends a span and starts none.
    """
    by_task = Window.partitionBy("id").orderBy("key")
    versions = task_versions(tasks, log).select("id", "op", *VALUE_COLUMNS, "time", F.lead("time").over(by_task).alias("next"))
    stands = F.col("next").isNull() | ~F.col("next").eqNullSafe(F.col("time"))
    return versions.where(stands & (F.col("op") != "unlink")).select(
        "id", F.col("time").alias("valid_from"), F.col("next").alias("valid_to"), *VALUE_COLUMNS
    )


def unknown_spans(tasks: DataFrame, log: DataFrame) -> DataFrame:
    """Stored tasks created before their first known version: ``id`` and that span."""
    first = task_versions(tasks, log).groupBy("id").agg(
        F.max("create_date").alias("valid_from"), F.min(F.struct("key", "time"))["time"].alias("valid_to")
    )
    return first.where(F.col("valid_from") < F.col("valid_to"))


def feed_gaps(tasks: DataFrame, log: DataFrame) -> DataFrame:
    """Changes that can't follow the one before them, with the operation that is ``missing``.

    A write or removal needs a task: after a removal, or as the first change
    of a task that isn't stored, a 'create' was lost. A 'create' right after
    a 'create' or 'write' means that an 'unlink' was.
    """
    changes = task_log_dedup(log.select("change_id", "task_id", "op", "write_date"))
    by_task = Window.partitionBy("task_id").orderBy("write_date", "change_id")
    paired = changes.withColumn("previous", F.lag("op").over(by_task))
    is_create = F.col("op") == "create"
    follows = paired.where(F.col("previous").isNotNull()).withColumn(
        "missing",
        F.when(is_create & F.col("previous").isin("create", "write"), "unlink").when(
            ~is_create & (F.col("previous") == "unlink"), "create"
        ),
    )
    stored = tasks.select(F.col("id").alias("task_id"))
    orphans = paired.where(F.col("previous").isNull() & ~is_create).join(stored, "task_id", "left_anti")
    found = follows.unionByName(orphans.withColumn("missing", F.lit("create")))
    return found.where(F.col("missing").isNotNull()).select("change_id", "task_id", "op", "write_date", "missing")


# --- SQL statements of the same results, for tests ---------------------------

# Standing versions of each task, removals included; a stored row without a time comes first.
TASK_SPANS_CTE = """
all_versions AS (
    SELECT id, 'row' AS op, name, user_id, project_id, company_id, stage_id, active, date_deadline,
           date_last_stage_update, write_date AS time, -1 AS change_id FROM project_task
    UNION ALL
    SELECT DISTINCT task_id, op, name, user_id, project_id, company_id, stage_id, active, date_deadline,
           date_last_stage_update, write_date, change_id FROM project_task_log
),
standing AS (
    SELECT * FROM all_versions
    QUALIFY row_number() OVER (PARTITION BY id, time ORDER BY change_id DESC) = 1
),
spans AS (
    SELECT *, time AS valid_from, lead(time) OVER (PARTITION BY id ORDER BY time NULLS FIRST) AS valid_to
    FROM standing
)"""

TASK_HISTORY_SQL = (
    "WITH "
    + TASK_SPANS_CTE
    + """
SELECT id, valid_from, valid_to, name, user_id, project_id, company_id, stage_id, active, date_deadline,
       date_last_stage_update
FROM spans WHERE op <> 'unlink'"""
)

FEED_GAPS_SQL = """
WITH paired AS (
    SELECT *, lag(op) OVER (PARTITION BY task_id ORDER BY write_date, change_id) AS previous
    FROM (SELECT DISTINCT change_id, task_id, op, write_date FROM project_task_log)
)
SELECT change_id, task_id, op, write_date, CASE WHEN op = 'create' THEN 'unlink' ELSE 'create' END AS missing
FROM paired
WHERE CASE WHEN op = 'create' THEN coalesce(previous <> 'unlink', false)
           WHEN previous IS NULL THEN task_id NOT IN (SELECT id FROM project_task)
           ELSE previous = 'unlink' END"""
