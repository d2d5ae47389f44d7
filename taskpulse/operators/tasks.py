"""Task filters: which tasks count, which are open, closed, late or finished.

A task *counts* for the status lines when it is active and its stage exists.
The stage lookup joined here carries the stage's closed flag, so a single
broadcast join both drops unknown stages and tells open from closed; no task
is read more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskpulse.functions.periods import ReportPeriods, last_week_bounds, month_bounds
from taskpulse.operators.stages import DEFAULT_RULE, ClosingRule, closure_lookup, stage_table
from taskpulse.sources.tables import TaskTables


def active_tasks(tasks: DataFrame) -> DataFrame:
    """Tasks whose ``active`` flag is true; false and NULL are left out."""
    return tasks.where(F.col("active"))


def staged_tasks(tables: TaskTables) -> DataFrame:
    """Tasks whose stage exists, with its name and sequence (active or not)."""
    return tables.tasks.select("id", "stage_id").join(stage_table(tables), "stage_id").select(
        "id", "stage_id", "stage_name", "sequence"
    )


def counted_tasks(
    tables: TaskTables, rule: ClosingRule = DEFAULT_RULE, whole_rows: bool = False
) -> DataFrame:
    """Active tasks in a known stage, with ``is_closed``, stage name and sequence.

    ``whole_rows`` adds the task columns that the status reports don't need.
    """
    tasks = tables.task_rows if whole_rows else tables.tasks
    return active_tasks(tasks).join(closure_lookup(tables, rule), "stage_id")


def open_tasks(counted: DataFrame) -> DataFrame:
    """Counted tasks in an open stage."""
    return counted.where(~F.col("is_closed"))


def closed_tasks(counted: DataFrame) -> DataFrame:
    """Counted tasks in a closed stage."""
    return counted.where(F.col("is_closed"))


def past_deadline(tasks: DataFrame, periods: ReportPeriods) -> DataFrame:
    """Tasks due before the report date (active flag and stage ignored)."""
    return tasks.where(periods.past_deadline()).select("id", "date_deadline")


def changed_this_month(tasks: DataFrame, periods: ReportPeriods) -> DataFrame:
    """Tasks whose finish time lies in the report month (id, finish_time)."""
    return tasks.where(periods.in_month()).select(
        "id", periods.finish_time().alias("finish_time")
    )


def changed_last_week(tasks: DataFrame, periods: ReportPeriods) -> DataFrame:
    """Tasks whose finish time lies in the week before the report week."""
    return tasks.where(periods.in_last_week()).select(
        "id", periods.finish_time().alias("finish_time")
    )


def fill_defaults(tasks: DataFrame, periods: ReportPeriods) -> DataFrame:
    """Each task's dates as the counters read them: NULL becomes the report date."""
    return tasks.select(
        "id",
        periods.finish_time().alias("finish_time"),
        periods.deadline_or_today().alias("deadline_or_today"),
    )


def deadline_month_bounds(tasks: DataFrame) -> DataFrame:
    """Each distinct deadline with the bounds of its month as the counters compare them."""
    days = tasks.select(F.col("date_deadline").alias("d")).where(F.col("d").isNotNull()).distinct()
    lo, hi = month_bounds(F.col("d"))
    return days.select("d", lo.alias("lo"), hi.alias("hi"))


def deadline_last_week_bounds(tasks: DataFrame) -> DataFrame:
    """Each distinct deadline with the Monday and Sunday of the week before its week."""
    days = tasks.select(F.col("date_deadline").alias("d")).where(F.col("d").isNotNull()).distinct()
    lo, hi = last_week_bounds(F.col("d"))
    return days.select("d", lo.alias("lo"), hi.alias("hi"))


def owner_logins(tables: TaskTables) -> DataFrame:
    """Active tasks with their owner's login; unassigned and unknown owners kept.

    One pass over the tasks. A heavy owner, or a large share of tasks without
    one, is left to adaptive execution, which splits a skewed join partition.
    """
    users = tables.users.select(F.col("id").alias("user_id"), "login")
    active = active_tasks(tables.tasks).select("id", "user_id")
    return active.join(users, "user_id", "left").select("id", "user_id", "login")


def delayed_task_list(counted: DataFrame, periods: ReportPeriods) -> DataFrame:
    """Open counted tasks past their deadline, with the days they are overdue."""
    return open_tasks(counted).where(periods.past_deadline()).select(
        "id",
        "user_id",
        "project_id",
        "company_id",
        "stage_id",
        "date_deadline",
        periods.days_overdue().alias("days_overdue"),
    )


def finished_task_list(counted: DataFrame, periods: ReportPeriods) -> DataFrame:
    """Closed counted tasks finished this month or last week, with both flags."""
    flagged = closed_tasks(counted).select(
        "id",
        "user_id",
        "project_id",
        "company_id",
        "stage_id",
        periods.finish_time().alias("finish_time"),
        periods.in_month().alias("in_month"),
        periods.in_last_week().alias("in_last_week"),
    )
    return flagged.where(F.col("in_month") | F.col("in_last_week"))


def stale_open_tasks(counted: DataFrame, periods: ReportPeriods, days: int) -> DataFrame:
    """Open tasks whose stage has not changed for more than ``days`` days.

    The cut-off is the report date at 00:00 minus ``days`` days; a task with no
    recorded stage change counts as changed on the report date.
    """
    if days < 0:
        raise ValueError("days must be at least 0")
    cutoff = F.date_sub(periods.day, days).cast("timestamp_ntz")
    return open_tasks(counted).where(periods.finish_time() < cutoff).select(
        "id", "user_id", "project_id", "stage_id", "date_last_stage_update"
    )


def duplicate_open_tasks(counted: DataFrame) -> DataFrame:
    """Open tasks whose title another open task of the project has, with the original's id.

    Titles are compared in lower case with single spaces; empty ones repeat
    nothing. The original is the first created, then the one of smallest id.
    It is found by an aggregation, so a title of very many tasks isn't
    gathered in one place.
    """
    title = F.regexp_replace(F.trim(F.lower("name")), " +", " ")
    titled = open_tasks(counted).withColumn("title", title).where(F.col("title") != "")
    age = F.struct(F.col("create_date").isNull(), "create_date", "id")
    originals = titled.groupBy(F.col("project_id").alias("in_project"), F.col("title").alias("same_title")).agg(
        F.min_by("id", age).alias("original_id"), F.count(F.lit(1)).alias("tasks")
    )
    repeated = originals.where(F.col("tasks") > 1)
    same = F.col("project_id").eqNullSafe(F.col("in_project")) & (F.col("title") == F.col("same_title"))
    return titled.join(repeated, same).where(F.col("id") != F.col("original_id")).select(
        "id", "original_id", "project_id", "user_id", "name"
    )


# --- SQL statements of the same results, for tests ---------------------------

# Counted tasks (active, known stage) and the global closed-stage set.
COUNTED_TASKS_CTE = """
closed AS (
    SELECT DISTINCT r.type_id AS stage_id
    FROM project_task_type_rel r
    JOIN project_project p ON p.id = r.project_id
    JOIN project_task_type s ON s.id = r.type_id
    WHERE r.type_id IN (7, 8) OR s.sequence >= 100
),
counted AS (
    SELECT t.*, t.stage_id IN (SELECT stage_id FROM closed) AS is_closed
    FROM project_task t
    JOIN project_task_type s ON s.id = t.stage_id
    WHERE t.active
),
bounds AS (
    SELECT CAST(date_trunc('month', DATE '{as_of}') AS TIMESTAMP) AS month_lo,
           CAST(last_day(DATE '{as_of}') AS TIMESTAMP) AS month_hi,
           CAST(CAST(date_trunc('week', DATE '{as_of}') AS DATE) - 7 AS TIMESTAMP) AS week_lo,
           CAST(CAST(date_trunc('week', DATE '{as_of}') AS DATE) - 1 AS TIMESTAMP) AS week_hi,
           CAST(DATE '{as_of}' AS TIMESTAMP) AS today
)"""

_WITH_COUNTED = "WITH " + COUNTED_TASKS_CTE + "\n"

ACTIVE_TASKS_SQL = """
SELECT id, user_id, project_id, company_id, stage_id FROM project_task WHERE active"""

STAGED_TASKS_SQL = """
SELECT t.id, t.stage_id, s.name AS stage_name, s.sequence
FROM project_task t JOIN project_task_type s ON s.id = t.stage_id"""

OPEN_TASKS_SQL = (
    _WITH_COUNTED
    + "SELECT id, user_id, project_id, company_id, stage_id, date_deadline FROM counted"
    + " WHERE NOT is_closed"
)

CLOSED_TASKS_SQL = (
    _WITH_COUNTED
    + "SELECT id, user_id, project_id, company_id, stage_id, date_last_stage_update FROM counted"
    + " WHERE is_closed"
)

PAST_DEADLINE_SQL = """
SELECT id, date_deadline FROM project_task WHERE date_deadline < DATE '{as_of}'"""

CHANGED_THIS_MONTH_SQL = """
SELECT id, coalesce(date_last_stage_update, CAST(DATE '{as_of}' AS TIMESTAMP)) AS finish_time
FROM project_task
WHERE coalesce(date_last_stage_update, CAST(DATE '{as_of}' AS TIMESTAMP))
      BETWEEN CAST(date_trunc('month', DATE '{as_of}') AS TIMESTAMP)
          AND CAST(last_day(DATE '{as_of}') AS TIMESTAMP)"""

CHANGED_LAST_WEEK_SQL = """
SELECT id, coalesce(date_last_stage_update, CAST(DATE '{as_of}' AS TIMESTAMP)) AS finish_time
FROM project_task
WHERE coalesce(date_last_stage_update, CAST(DATE '{as_of}' AS TIMESTAMP))
      BETWEEN CAST(CAST(date_trunc('week', DATE '{as_of}') AS DATE) - 7 AS TIMESTAMP)
          AND CAST(CAST(date_trunc('week', DATE '{as_of}') AS DATE) - 1 AS TIMESTAMP)"""

FILL_DEFAULTS_SQL = """
SELECT id, coalesce(date_last_stage_update, CAST(DATE '{as_of}' AS TIMESTAMP)) AS finish_time,
       coalesce(date_deadline, DATE '{as_of}') AS deadline_or_today
FROM project_task"""

MONTH_BOUNDS_SQL = """
SELECT DISTINCT date_deadline AS d,
       CAST(date_trunc('month', date_deadline) AS TIMESTAMP) AS lo,
       CAST(last_day(date_deadline) AS TIMESTAMP) AS hi
FROM project_task WHERE date_deadline IS NOT NULL"""

LAST_WEEK_BOUNDS_SQL = """
SELECT DISTINCT date_deadline AS d,
       CAST(CAST(date_trunc('week', date_deadline) AS DATE) - 7 AS TIMESTAMP) AS lo,
       CAST(CAST(date_trunc('week', date_deadline) AS DATE) - 1 AS TIMESTAMP) AS hi
FROM project_task WHERE date_deadline IS NOT NULL"""

OWNER_LOGINS_SQL = """
SELECT t.id, t.user_id, u.login
FROM project_task t LEFT JOIN res_users u ON u.id = t.user_id WHERE t.active"""

DELAYED_TASK_LIST_SQL = (
    _WITH_COUNTED
    + """SELECT id, user_id, project_id, company_id, stage_id, date_deadline,
       CAST(DATE '{as_of}' - date_deadline AS BIGINT) AS days_overdue
FROM counted WHERE NOT is_closed AND date_deadline < DATE '{as_of}'"""
)

FINISHED_TASK_LIST_SQL = (
    _WITH_COUNTED
    + """SELECT * FROM (
    SELECT id, user_id, project_id, company_id, stage_id,
           coalesce(date_last_stage_update, today) AS finish_time,
           coalesce(date_last_stage_update, today) BETWEEN month_lo AND month_hi AS in_month,
           coalesce(date_last_stage_update, today) BETWEEN week_lo AND week_hi AS in_last_week
    FROM counted, bounds WHERE is_closed
) WHERE in_month OR in_last_week"""
)

STALE_OPEN_TASKS_SQL = (
    _WITH_COUNTED
    + """SELECT id, user_id, project_id, stage_id, date_last_stage_update
FROM counted
WHERE NOT is_closed
  AND coalesce(date_last_stage_update, CAST(DATE '{as_of}' AS TIMESTAMP))
      < CAST(DATE '{as_of}' - {days} AS TIMESTAMP)"""
)

DUPLICATE_OPEN_TASKS_SQL = (
    _WITH_COUNTED
    + """, titled AS (
    SELECT *, regexp_replace(trim(lower(name), ' '), ' +', ' ', 'g') AS title FROM counted WHERE NOT is_closed
)
SELECT id, first_value(id) OVER w AS original_id, project_id, user_id, name
FROM titled WHERE title <> ''
WINDOW w AS (PARTITION BY project_id, title ORDER BY create_date NULLS LAST, id)
QUALIFY id <> original_id"""
)
