"""How work flows over time: stages per day, open tasks and backlog per week.

Spans of time become changes of a level at their ends. These are summed per
group and day, a running sum gives the level between them, and only then is
each constant stretch expanded to its days. No task is paired with every day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskpulse.functions.periods import to_date
from taskpulse.operators.stages import DEFAULT_RULE, ClosingRule, closure_lookup, stage_table
from taskpulse.operators.tasks import COUNTED_TASKS_CTE, active_tasks, counted_tasks
from taskpulse.operators.timeline import TASK_SPANS_CTE, task_history, unknown_spans
from taskpulse.sources.tables import TaskTables


def _date_range(start: dt.date | str, end: dt.date | str) -> tuple[dt.date, dt.date]:
    first, last = to_date(start), to_date(end)
    if first is None or last is None or first > last:
        raise ValueError("need start <= end")
    return first, last


def _monday(day: dt.date) -> dt.date:
    return day - dt.timedelta(days=day.weekday())


def _stretches(changes: DataFrame, keys: list[str], levels: list[str], end: dt.date) -> DataFrame:
    """Running sums of ``levels`` per group, each from its ``day`` to before ``until`` (at last ``end``)."""
    summed = changes.groupBy(*keys, "day").agg(*[F.sum(c).alias(c) for c in changes.columns if c not in {*keys, "day"}])
    by_day = Window.partitionBy(*keys).orderBy("day")
    until = F.coalesce(F.lead("day").over(by_day), F.lit(end))
    running = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    others = [c for c in summed.columns if c not in levels]
    stretches = summed.select(*others, until.alias("until"), *[F.sum(c).over(running).alias(c) for c in levels])
    return stretches.where(F.col("day") < F.col("until"))


def _days(step: int) -> Column:
    """Every ``step``-th day of a stretch."""
    return F.explode(F.sequence("day", F.date_sub("until", step), F.expr(f"INTERVAL '{step}' DAY")))


def _change(since: Column, until: Column, first: dt.date, end: dt.date, level: str, levels: list[str]) -> Column:
    """The two changes that a span adds to ``level``, NULL if it misses the range ``first`` to before ``end``."""
    since, until = F.greatest(since, F.lit(first)), F.least(until, F.lit(end))

    def change(day: Column, by: int) -> Column:
        return F.struct(day.alias("day"), *[F.lit(by if c == level else 0).alias(c) for c in levels])

    return F.when(since < until, F.array(change(since, 1), change(until, -1)))


def cumulative_flow(tables: TaskTables, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Active tasks per stage at the end of every day from ``start`` to ``end``.

    A stored task that was created before its first known version counts in a
    row without stage until then.
    """
    first, last = _date_range(start, end)
    after = last + dt.timedelta(days=1)

    def daily(spans: DataFrame) -> DataFrame:
        change = _change(F.to_date("valid_from"), F.to_date("valid_to"), first, after, "tasks", ["tasks"])
        changes = spans.select("stage_id", F.inline(change))
        stretches = _stretches(changes, ["stage_id"], ["tasks"], after).where(F.col("tasks") > 0)
        return stretches.select(_days(1).alias("day"), "stage_id", "tasks")

    known = daily(active_tasks(task_history(tables.task_rows, tables.task_log))).join(stage_table(tables), "stage_id")
    unknown = daily(
        unknown_spans(tables.task_rows, tables.task_log).withColumn("stage_id", F.lit(None).cast("bigint"))
    )
    rows = known.unionByName(unknown, allowMissingColumns=True)
    return rows.select("day", "stage_id", "stage_name", "sequence", "tasks")


def owner_week_trend(
    tables: TaskTables, start: dt.date | str, end: dt.date | str, rule: ClosingRule = DEFAULT_RULE
) -> DataFrame:
    """Per owner, open and delayed tasks as they stood at the end of each Monday in the range.

    Past owners, stages and deadlines are those of the change feed. Owners
    with nothing open on a Monday are left out, NULL being an owner.
    """
    first, last = _date_range(start, end)
    first, after = _monday(first + dt.timedelta(days=6)), _monday(last) + dt.timedelta(days=7)
    levels = ["nbr_open", "nbr_open_delay"]

    def next_monday(day: Column) -> Column:
        return F.to_date(F.trunc(F.date_add(day, 6), "week"))

    since, until = F.to_date("valid_from"), F.to_date("valid_to")
    late = F.when(F.col("date_deadline").isNotNull(), F.greatest(since, F.date_add("date_deadline", 1)))
    states = active_tasks(task_history(tables.task_rows, tables.task_log)).join(closure_lookup(tables, rule), "stage_id")
    opened = _change(next_monday(since), next_monday(until), first, after, "nbr_open", levels)
    delayed = F.when(late.isNotNull(), _change(next_monday(late), next_monday(until), first, after, "nbr_open_delay", levels))
    both = F.flatten(F.filter(F.array(opened, delayed), lambda c: c.isNotNull()))
    changes = states.where(~F.col("is_closed")).select("user_id", F.inline(both))
    stretches = _stretches(changes, ["user_id"], levels, after).where(F.col("nbr_open") > 0)
    return stretches.select(_days(7).alias("week_start"), "user_id", *levels)


def created_vs_finished(
    tables: TaskTables, start: dt.date | str, end: dt.date | str, rule: ClosingRule = DEFAULT_RULE
) -> DataFrame:
    """Per project and week: tasks created, tasks finished and the backlog at the week's end.

    Weeks are whole, from that of ``start`` to that of ``end``. A missing
    creation or finishing time reads as ``end`` at 00:00.
    """
    first, last = _date_range(start, end)
    first, after = _monday(first), _monday(last) + dt.timedelta(days=7)
    counted = counted_tasks(tables, rule, whole_rows=True)

    def week(time: str) -> Column:
        return F.to_date(F.trunc(F.coalesce(F.to_date(time), F.lit(last)), "week"))

    created, finished = week("create_date"), week("date_last_stage_update")

    def change(day: Column, **counts: int) -> Column:
        names = ("created", "finished", "backlog")
        return F.struct(day.alias("day"), *[F.lit(counts.get(name, 0)).alias(name) for name in names])

    entered = change(created, created=1, backlog=1)
    left = [change(finished, finished=1), change(F.greatest(created, finished), backlog=-1)]
    changes = counted.select(
        "project_id", F.inline(F.when(F.col("is_closed"), F.array(entered, *left)).otherwise(F.array(entered)))
    ).where(F.col("day") < F.lit(after))
    inside = F.col("day") >= F.lit(first)
    clipped = changes.select(
        "project_id",
        F.greatest("day", F.lit(first)).alias("day"),
        *[F.when(inside, F.col(c)).otherwise(0).alias(c) for c in ("created", "finished")],
        "backlog",
    )
    stretches = _stretches(clipped, ["project_id"], ["backlog"], after)
    weeks = stretches.select("project_id", _days(7).alias("week"), "day", "created", "finished", "backlog")
    rows = weeks.select(
        "project_id",
        "week",
        *[F.when(F.col("week") == F.col("day"), F.col(c)).otherwise(0).alias(c) for c in ("created", "finished")],
        "backlog",
    )
    return rows.where(F.greatest("created", "finished", "backlog") > 0)


# --- SQL statements of the same results, for tests ---------------------------

CUMULATIVE_FLOW_SQL = (
    "WITH "
    + TASK_SPANS_CTE
    + """,
days AS (SELECT CAST(unnest(range(DATE '{start}', DATE '{end}' + 1, INTERVAL 1 DAY)) AS DATE) AS day)
SELECT d.day, s.stage_id, y.name AS stage_name, y.sequence, count(*) AS tasks
FROM days d
JOIN spans s ON coalesce(s.valid_from < d.day + 1, true) AND coalesce(s.valid_to >= d.day + 1, true)
JOIN project_task_type y ON y.id = s.stage_id
WHERE s.op <> 'unlink' AND s.active
GROUP BY ALL
UNION ALL
SELECT d.day, NULL, NULL, NULL, count(*)
FROM days d
JOIN project_task t ON t.create_date < d.day + 1
WHERE NOT EXISTS (SELECT 1 FROM spans s WHERE s.id = t.id AND coalesce(s.valid_from < d.day + 1, true))
GROUP BY d.day"""
)

OWNER_WEEK_TREND_SQL = (
    "WITH "
    + TASK_SPANS_CTE
    + ","
    + COUNTED_TASKS_CTE.replace("FROM project_task t", "FROM spans t")
    + """,
mondays AS (
    SELECT CAST(d AS DATE) AS d
    FROM (SELECT unnest(range(DATE '{start}', DATE '{end}' + 1, INTERVAL 1 DAY)) AS d)
    WHERE isodow(CAST(d AS DATE)) = 1
)
SELECT m.d AS week_start, c.user_id, count(*) AS nbr_open,
       count(*) FILTER (WHERE c.date_deadline < m.d) AS nbr_open_delay
FROM counted c
JOIN mondays m ON coalesce(c.valid_from < m.d + 1, true) AND coalesce(c.valid_to >= m.d + 1, true)
WHERE NOT c.is_closed AND c.op <> 'unlink'
GROUP BY m.d, c.user_id"""
)

CREATED_VS_FINISHED_SQL = (
    "WITH "
    + COUNTED_TASKS_CTE
    + """,
dated AS (
    SELECT project_id, is_closed, coalesce(create_date, DATE '{end}') AS c,
           coalesce(date_last_stage_update, DATE '{end}') AS f
    FROM counted
),
weeks AS (
    SELECT CAST(unnest(range(date_trunc('week', DATE '{start}'), DATE '{end}' + 1, INTERVAL 7 DAY)) AS DATE) AS week
)
SELECT d.project_id, w.week,
       count(*) FILTER (WHERE c >= w.week AND c < w.week + 7) AS created,
       count(*) FILTER (WHERE is_closed AND f >= w.week AND f < w.week + 7) AS finished,
       count(*) FILTER (WHERE c < w.week + 7 AND NOT (is_closed AND f < w.week + 7)) AS backlog
FROM dated d CROSS JOIN weeks w
GROUP BY d.project_id, w.week
HAVING created + finished + backlog > 0"""
)
