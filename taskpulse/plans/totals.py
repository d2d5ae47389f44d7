"""Roll-ups and triage views built on the status lines and counted tasks.

Every aggregation here groups first and joins names afterwards, so lookups
meet the small aggregated side, and every grouping is a two-phase hash
aggregate that absorbs heavy owners and projects on the map side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskpulse.functions.periods import CALENDAR, MIDNIGHT, ReportPeriods, to_date
from taskpulse.operators.counters import COUNTERS, GROUP_KEYS
from taskpulse.operators.feed import (
    DEADLINE_MOVES_SQL,
    STAGE_STAYS_SQL,
    deadline_moves,
    stage_stays,
)
from taskpulse.operators.stages import DEFAULT_RULE, ClosingRule, closure_lookup, stage_table
from taskpulse.operators.tasks import active_tasks, counted_tasks, delayed_task_list, open_tasks
from taskpulse.plans.reports import (
    COUNTED_TASKS_CTE,
    STAGE_OWNERS_CTE,
    STATUS_COUNTERS_CTE,
    owner_stage_pairs,
    status_lines,
    with_logins,
)
from taskpulse.sources.tables import TaskTables


def totals_by(lines: DataFrame, key: str) -> DataFrame:
    """Lines summed per one key (owner, project or company), with the line count."""
    return lines.groupBy(key).agg(
        F.count(F.lit(1)).alias("lines"), *[F.sum(c).cast("bigint").alias(c) for c in COUNTERS]
    )


#: Which columns a level covers, and the flag that says so.
LEVEL_FLAGS = {"user_id": "by_user", "project_id": "by_project", "company_id": "by_company"}


def counters_all_levels(lines: DataFrame) -> DataFrame:
    """Counters of the status lines summed per owner, project, company, every combination, and in total.

    The flags tell a total over all owners (``by_user`` false) from the row of
    tasks without one (``by_user`` true, ``user_id`` NULL). All levels come
    from one pass over the lines.
    """
    flags = [(F.grouping(key) == 0).alias(flag) for key, flag in LEVEL_FLAGS.items()]
    sums = [F.sum(c).cast("bigint").alias(c) for c in COUNTERS]
    return lines.cube(*LEVEL_FLAGS).agg(*flags, *sums).select(*LEVEL_FLAGS.values(), *LEVEL_FLAGS, *COUNTERS)


def owners_by_stage(tables: TaskTables) -> DataFrame:
    """Number of overview rows (owners, unassigned counted once) per stage."""
    counts = owner_stage_pairs(tables).groupBy("stage_id").agg(F.count(F.lit(1)).alias("owners"))
    return counts.join(stage_table(tables), "stage_id").select(
        "stage_id", F.col("stage_name").alias("name"), "owners"
    )


def stage_owner_task_counts(tables: TaskTables) -> DataFrame:
    """The overview rows with the number of active tasks behind each."""
    counts = active_tasks(tables.tasks).groupBy("stage_id", "user_id").agg(
        F.count(F.lit(1)).alias("tasks")
    )
    staged = counts.join(stage_table(tables), "stage_id")
    return with_logins(staged, tables).select(
        "stage_id", F.col("stage_name").alias("name"), "user_id", "login", "tasks"
    )


def top_owners_by_open(
    tables: TaskTables, periods: ReportPeriods, k: int, rule: ClosingRule = DEFAULT_RULE
) -> DataFrame:
    """The ``k`` owners with the most open tasks (ties by lower owner id).

    ``orderBy(...).limit(k)`` runs as a per-partition top-k followed by a
    merge of at most k rows per partition, so no task sees all owners.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    lines = status_lines(tables, periods, rule, with_id=False)
    per_owner = (
        lines.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.sum("nbr_open").cast("bigint").alias("nbr_open"))
    )
    top = per_owner.orderBy(F.desc("nbr_open"), F.asc("user_id")).limit(k)
    ranked = top.select(
        F.row_number().over(Window.orderBy(F.desc("nbr_open"), F.asc("user_id")))
        .cast("bigint")
        .alias("rank"),
        "user_id",
        "nbr_open",
    )
    return with_logins(ranked, tables).select("rank", "user_id", "login", "nbr_open")


def stage_funnel(tables: TaskTables, rule: ClosingRule = DEFAULT_RULE) -> DataFrame:
    """Counted tasks per project and stage, with the stage's closed flag."""
    counts = active_tasks(tables.tasks).groupBy("project_id", "stage_id").agg(
        F.count(F.lit(1)).alias("tasks")
    )
    return counts.join(closure_lookup(tables, rule), "stage_id").select(
        "project_id", "stage_id", "stage_name", "sequence", "is_closed", "tasks"
    )


def unassigned_open_by_project(
    tables: TaskTables, periods: ReportPeriods, rule: ClosingRule = DEFAULT_RULE
) -> DataFrame:
    """Open tasks without an owner per project, and how many are delayed."""
    orphans = open_tasks(counted_tasks(tables, rule)).where(F.col("user_id").isNull())
    return orphans.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("unassigned_open"),
        F.count_if(periods.past_deadline()).alias("unassigned_delayed"),
    )


def approx_owners_per_stage(tables: TaskTables, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct owners of active tasks per known stage (HyperLogLog++)."""
    est = active_tasks(tables.tasks).groupBy("stage_id").agg(
        F.approx_count_distinct("user_id", rsd=relative_error).cast("bigint").alias("approx_owners")
    )
    return est.join(stage_table(tables), "stage_id").select(
        "stage_id", F.col("stage_name").alias("name"), "approx_owners"
    )


def approx_overdue_quantiles(
    tables: TaskTables,
    periods: ReportPeriods,
    rule: ClosingRule = DEFAULT_RULE,
    accuracy: int = 10_000,
) -> DataFrame:
    """Exact count and approximate median and 90th percentile of days overdue per project."""
    late = delayed_task_list(counted_tasks(tables, rule), periods)
    q = late.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("delayed"),
        F.percentile_approx("days_overdue", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select(
        "project_id",
        "delayed",
        F.col("_q")[0].cast("bigint").alias("p50_days"),
        F.col("_q")[1].cast("bigint").alias("p90_days"),
    )


def reopened_tasks(tables: TaskTables, rule: ClosingRule = DEFAULT_RULE) -> DataFrame:
    """Moves from a closed stage straight back to an open one, per project and week.

    From consecutive stage moves of each task in the change feed (see
    :func:`stage_stays`): a reopening is a move into an open stage right after
    a move into a closed one. Counted per project of the reopening change
    (NULL a value) and Monday of its week: reopenings, and distinct tasks.
    """
    flags = closure_lookup(tables, rule).select("stage_id", "is_closed")
    stays = stage_stays(tables.task_log)
    came = flags.select(F.col("stage_id"), F.col("is_closed").alias("from_closed"))
    went = flags.select(
        F.col("stage_id").alias("next_stage_id"), F.col("is_closed").alias("to_closed")
    )
    moves = stays.join(came, "stage_id").join(went, "next_stage_id")
    reopened = moves.where(F.col("from_closed") & ~F.col("to_closed"))
    per_task = reopened.groupBy(
        F.col("next_project_id").alias("project_id"),
        F.trunc(F.to_date("left_at"), "week").alias("week_start"),
        "task_id",
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_task.groupBy("project_id", "week_start").agg(
        F.sum("n").cast("bigint").alias("reopenings"),
        F.count(F.lit(1)).alias("tasks"),
    )


def deadline_slippage(tables: TaskTables) -> DataFrame:
    """Per project, how often and how far task deadlines were moved later.

    From consecutive changes of each task in the feed (:func:`deadline_moves`),
    per project of the later change (NULL a value): slips, distinct tasks,
    total days moved and the largest single move.
    """
    moves = deadline_moves(tables.task_log)
    return moves.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("slips"),
        F.count_distinct("task_id").alias("tasks"),
        F.sum("days").cast("bigint").alias("days_moved"),
        F.max("days").alias("max_days"),
    )


# Bands of days overdue used for triage: 1-7, 8-30, 31-90 and more than 90.
OVERDUE_BANDS = ((1, 7), (8, 30), (31, 90), (91, None))


def _band_name(lo: int, hi: int | None) -> str:
    return f"overdue_{lo}_{hi}" if hi is not None else f"overdue_over_{lo - 1}"


def overdue_aging_bands(
    tables: TaskTables, periods: ReportPeriods, rule: ClosingRule = DEFAULT_RULE
) -> DataFrame:
    """Delayed tasks per project, counted in bands of days overdue, with the total."""
    late = delayed_task_list(counted_tasks(tables, rule), periods)
    days = F.col("days_overdue")
    bands = []
    for lo, hi in OVERDUE_BANDS:
        inside = days >= lo if hi is None else days.between(lo, hi)
        bands.append(F.count_if(inside).alias(_band_name(lo, hi)))
    return late.groupBy("project_id").agg(*bands, F.count(F.lit(1)).alias("delayed"))


def stage_dwell_times(tables: TaskTables, accuracy: int = 10_000) -> DataFrame:
    """How long tasks stay in each stage, from consecutive stage moves in the feed.

    Per stage moved into: the number of completed stays, their average in
    days, and approximate median and 90th-percentile stays in days. A task's
    last move has no end yet and is not counted.
    """
    stays = stage_stays(tables.task_log).withColumn(
        "days", F.col("stay_us") / F.lit(86_400_000_000.0)
    )
    per_stage = stays.groupBy("stage_id").agg(
        F.count(F.lit(1)).alias("stays"),
        F.avg("days").alias("avg_days"),
        F.percentile_approx("days", [0.5, 0.9], accuracy).alias("_q"),
    )
    names = stage_table(tables).select("stage_id", F.col("stage_name").alias("name"))
    return per_stage.join(names, "stage_id", "left").select(
        "stage_id",
        "name",
        "stays",
        "avg_days",
        F.col("_q")[0].alias("p50_days"),
        F.col("_q")[1].alias("p90_days"),
    )


def lines_change_between_dates(
    tables: TaskTables,
    d1: dt.date | str,
    d2: dt.date | str,
    rule: ClosingRule = DEFAULT_RULE,
    bounds: str = MIDNIGHT,
) -> DataFrame:
    """Per group, each counter at ``d2`` minus the counter at ``d1``.

    Both dates are evaluated in one scan and one aggregation; a group missing
    on a date counts as zeros there, and groups with no change are left out.
    """
    p1, p2 = ReportPeriods(d1, bounds), ReportPeriods(d2, bounds)
    counted = counted_tasks(tables, rule)
    is_open = ~F.col("is_closed")
    closed = F.col("is_closed")
    flags = counted.select(
        *GROUP_KEYS,
        is_open.alias("o"),
        (is_open & p1.past_deadline()).alias("l1"),
        (is_open & p2.past_deadline()).alias("l2"),
        (closed & p1.in_month()).alias("m1"),
        (closed & p2.in_month()).alias("m2"),
        (closed & p1.in_last_week()).alias("w1"),
        (closed & p2.in_last_week()).alias("w2"),
    )
    changed = flags.where(
        (F.col("l1") != F.col("l2")) | (F.col("m1") != F.col("m2")) | (F.col("w1") != F.col("w2"))
    )
    deltas = changed.groupBy(*GROUP_KEYS).agg(
        F.lit(0).cast("bigint").alias("delta_open"),
        (F.count_if("l2") - F.count_if("l1")).alias("delta_delay"),
        (F.count_if("m2") - F.count_if("m1")).alias("delta_done_month"),
        (F.count_if("w2") - F.count_if("w1")).alias("delta_done_lastwk"),
    )
    return deltas.where(
        (F.col("delta_delay") != 0)
        | (F.col("delta_done_month") != 0)
        | (F.col("delta_done_lastwk") != 0)
    )


def status_lines_over_dates(
    tables: TaskTables,
    start: dt.date | str,
    end: dt.date | str,
    rule: ClosingRule = DEFAULT_RULE,
    bounds: str = MIDNIGHT,
) -> DataFrame:
    """Status lines (without id) for every report date from ``start`` to ``end``.

    Each task feeds each counter over one interval of report dates (open: all
    dates; delayed: after its deadline; finished this month: the dates of the
    month it finished in; finished last week: the week after it finished).
    Each interval becomes a +1 and a -1 change point; change points are summed
    per group and date, a running sum per group (at most one row per date in
    the range) gives the counters, and each constant stretch is expanded to
    its dates. No task is paired with every date.
    """
    lo_day, hi_day = to_date(start), to_date(end)
    if lo_day is None or hi_day is None or lo_day > hi_day:
        raise ValueError("need start <= end")
    lo, hi = F.lit(lo_day), F.lit(hi_day)
    counted = counted_tasks(tables, rule)
    f = F.col("date_last_stage_update")
    f_day = F.to_date(f)
    month_first = F.trunc(f_day, "month")
    month_last = F.last_day(f_day)
    week_monday = F.trunc(f_day, "week")
    if bounds == CALENDAR:
        month_ok = F.lit(True)
        week_ok = F.lit(True)
    else:
        month_ok = f <= month_last.cast("timestamp_ntz")
        week_ok = f <= F.date_add(week_monday, 6).cast("timestamp_ntz")
    is_open = ~F.col("is_closed")
    closed = F.col("is_closed")

    def interval(kind: int, when, a, b):
        return F.when(when, F.struct(F.lit(kind).alias("k"), a.alias("a"), b.alias("b")))

    spans = F.array(
        interval(0, is_open, lo, hi),
        interval(
            1, is_open & F.col("date_deadline").isNotNull(), F.date_add("date_deadline", 1), hi
        ),
        interval(2, closed & f.isNull(), lo, hi),
        interval(2, closed & f.isNotNull() & month_ok, month_first, month_last),
        interval(
            3,
            closed & f.isNotNull() & week_ok,
            F.date_add(week_monday, 7),
            F.date_add(week_monday, 13),
        ),
    )
    span = F.explode(F.filter(spans, lambda s: s.isNotNull())).alias("s")
    clipped = counted.select(*GROUP_KEYS, span).select(
        *GROUP_KEYS,
        F.col("s.k").alias("k"),
        F.greatest(F.col("s.a"), lo).alias("a"),
        F.least(F.col("s.b"), hi).alias("b"),
    ).where(F.col("a") <= F.col("b"))
    points = F.explode(
        F.array(
            F.struct(F.col("a").alias("d"), F.lit(1).alias("v")),
            F.struct(F.date_add("b", 1).alias("d"), F.lit(-1).alias("v")),
        )
    ).alias("p")
    steps = clipped.select(*GROUP_KEYS, "k", points).select(
        *GROUP_KEYS,
        F.col("p.d").alias("d"),
        *[F.when(F.col("k") == i, F.col("p.v")).otherwise(0).alias(f"s{i}") for i in range(4)],
    )
    per_day = steps.groupBy(*GROUP_KEYS, "d").agg(
        *[F.sum(f"s{i}").alias(f"s{i}") for i in range(4)]
    )
    w = Window.partitionBy(*GROUP_KEYS).orderBy("d")
    running = Window.partitionBy(*GROUP_KEYS).orderBy("d").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    levels = per_day.select(
        *GROUP_KEYS,
        "d",
        F.coalesce(F.date_sub(F.lead("d").over(w), 1), hi).alias("until"),
        *[F.sum(f"s{i}").over(running).cast("bigint").alias(c) for i, c in enumerate(COUNTERS)],
    )
    live = levels.where((F.col("d") <= hi) & (F.greatest(*[F.col(c) for c in COUNTERS]) > 0))
    return live.select(
        F.explode(F.sequence("d", F.least("until", hi))).alias("as_of"), *GROUP_KEYS, *COUNTERS
    )


# --- SQL statements of the same results, for tests ---------------------------

_WITH_LINES = "WITH " + STATUS_COUNTERS_CTE

COUNTERS_ALL_LEVELS_SQL = (
    "WITH "
    + STATUS_COUNTERS_CTE
    + """
SELECT grouping(user_id) = 0 AS by_user, grouping(project_id) = 0 AS by_project, grouping(company_id) = 0 AS by_company,
       user_id, project_id, company_id,
       CAST(sum(nbr_open) AS BIGINT) AS nbr_open, CAST(sum(nbr_open_delay) AS BIGINT) AS nbr_open_delay,
       CAST(sum(nbr_done_month) AS BIGINT) AS nbr_done_month, CAST(sum(nbr_done_lastwk) AS BIGINT) AS nbr_done_lastwk
FROM lines GROUP BY CUBE (user_id, project_id, company_id) HAVING count(*) > 0"""
)

TOTALS_BY_KEY_SQL = (
    _WITH_LINES
    + """
SELECT {key}, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(nbr_open) AS BIGINT) AS nbr_open,
       CAST(sum(nbr_open_delay) AS BIGINT) AS nbr_open_delay,
       CAST(sum(nbr_done_month) AS BIGINT) AS nbr_done_month,
       CAST(sum(nbr_done_lastwk) AS BIGINT) AS nbr_done_lastwk
FROM lines GROUP BY {key}"""
)

TOP_OWNERS_BY_OPEN_SQL = (
    _WITH_LINES
    + """
SELECT CAST(row_number() OVER (ORDER BY o.nbr_open DESC, o.user_id) AS BIGINT) AS rank,
       o.user_id, u.login, o.nbr_open
FROM (SELECT user_id, CAST(sum(nbr_open) AS BIGINT) AS nbr_open FROM lines
      WHERE user_id IS NOT NULL GROUP BY user_id) o
LEFT JOIN res_users u ON u.id = o.user_id
QUALIFY rank <= {k}"""
)

OWNERS_BY_STAGE_SQL = (
    "WITH "
    + STAGE_OWNERS_CTE
    + """
SELECT stage_id, any_value(name) AS name, CAST(count(*) AS BIGINT) AS owners
FROM overview GROUP BY stage_id"""
)

STAGE_OWNER_TASK_COUNTS_SQL = (
    "WITH "
    + STAGE_OWNERS_CTE
    + """,
per_pair AS (
    SELECT stage_id, user_id, CAST(count(*) AS BIGINT) AS tasks
    FROM project_task WHERE active GROUP BY stage_id, user_id
)
SELECT o.stage_id, o.name, o.user_id, o.login, p.tasks
FROM overview o JOIN per_pair p
  ON p.stage_id = o.stage_id AND p.user_id IS NOT DISTINCT FROM o.user_id"""
)

STAGE_FUNNEL_SQL = (
    "WITH "
    + COUNTED_TASKS_CTE
    + """
SELECT c.project_id, c.stage_id, any_value(s.name) AS stage_name,
       any_value(s.sequence) AS sequence, any_value(c.is_closed) AS is_closed,
       CAST(count(*) AS BIGINT) AS tasks
FROM counted c JOIN project_task_type s ON s.id = c.stage_id
GROUP BY c.project_id, c.stage_id"""
)

UNASSIGNED_OPEN_BY_PROJECT_SQL = (
    "WITH "
    + COUNTED_TASKS_CTE
    + """
SELECT project_id, CAST(count(*) AS BIGINT) AS unassigned_open,
       CAST(count(*) FILTER (WHERE date_deadline < DATE '{as_of}') AS BIGINT) AS unassigned_delayed
FROM counted WHERE NOT is_closed AND user_id IS NULL GROUP BY project_id"""
)

# Status lines at one date by conditional counting (placeholders: name, d).
LINES_AT_DATE_CTE = """
{name} AS (
    SELECT user_id, project_id, company_id,
           count(*) FILTER (WHERE NOT is_closed) AS nbr_open,
           count(*) FILTER (WHERE NOT is_closed AND date_deadline < DATE '{d}') AS nbr_open_delay,
           count(*) FILTER (WHERE is_closed AND coalesce(date_last_stage_update,
                  CAST(DATE '{d}' AS TIMESTAMP)) BETWEEN
                  CAST(date_trunc('month', DATE '{d}') AS TIMESTAMP)
                  AND CAST(last_day(DATE '{d}') AS TIMESTAMP)) AS nbr_done_month,
           count(*) FILTER (WHERE is_closed AND coalesce(date_last_stage_update,
                  CAST(DATE '{d}' AS TIMESTAMP)) BETWEEN
                  CAST(CAST(date_trunc('week', DATE '{d}') AS DATE) - 7 AS TIMESTAMP)
                  AND CAST(CAST(date_trunc('week', DATE '{d}') AS DATE) - 1 AS TIMESTAMP))
                  AS nbr_done_lastwk
    FROM counted GROUP BY user_id, project_id, company_id
    HAVING nbr_open + nbr_done_month + nbr_done_lastwk > 0
)"""

LINES_CHANGE_BETWEEN_DATES_SQL = (
    "WITH "
    + COUNTED_TASKS_CTE
    + ","
    + LINES_AT_DATE_CTE.replace("{name}", "lines_d1").replace("{d}", "{d1}")
    + ","
    + LINES_AT_DATE_CTE.replace("{name}", "lines_d2").replace("{d}", "{d2}")
    + """
SELECT coalesce(b.user_id, a.user_id) AS user_id,
       coalesce(b.project_id, a.project_id) AS project_id,
       coalesce(b.company_id, a.company_id) AS company_id,
       CAST(coalesce(b.nbr_open, 0) - coalesce(a.nbr_open, 0) AS BIGINT) AS delta_open,
       CAST(coalesce(b.nbr_open_delay, 0) - coalesce(a.nbr_open_delay, 0) AS BIGINT) AS delta_delay,
       CAST(coalesce(b.nbr_done_month, 0) - coalesce(a.nbr_done_month, 0) AS BIGINT)
           AS delta_done_month,
       CAST(coalesce(b.nbr_done_lastwk, 0) - coalesce(a.nbr_done_lastwk, 0) AS BIGINT)
           AS delta_done_lastwk
FROM lines_d1 a FULL JOIN lines_d2 b
  ON a.user_id IS NOT DISTINCT FROM b.user_id AND a.project_id IS NOT DISTINCT FROM b.project_id
 AND a.company_id IS NOT DISTINCT FROM b.company_id
WHERE coalesce(b.nbr_open, 0) <> coalesce(a.nbr_open, 0)
   OR coalesce(b.nbr_open_delay, 0) <> coalesce(a.nbr_open_delay, 0)
   OR coalesce(b.nbr_done_month, 0) <> coalesce(a.nbr_done_month, 0)
   OR coalesce(b.nbr_done_lastwk, 0) <> coalesce(a.nbr_done_lastwk, 0)"""
)

STATUS_LINES_OVER_DATES_SQL = (
    "WITH "
    + COUNTED_TASKS_CTE
    + """,
days AS (SELECT CAST(unnest(range(DATE '{start}', DATE '{end}' + 1, INTERVAL 1 DAY)) AS DATE) AS d),
per_day AS (
    SELECT d.d AS as_of, c.user_id, c.project_id, c.company_id,
           count(*) FILTER (WHERE NOT c.is_closed) AS nbr_open,
           count(*) FILTER (WHERE NOT c.is_closed AND c.date_deadline < d.d) AS nbr_open_delay,
           count(*) FILTER (WHERE c.is_closed AND coalesce(c.date_last_stage_update,
                  CAST(d.d AS TIMESTAMP)) BETWEEN CAST(date_trunc('month', d.d) AS TIMESTAMP)
                  AND CAST(last_day(d.d) AS TIMESTAMP)) AS nbr_done_month,
           count(*) FILTER (WHERE c.is_closed AND coalesce(c.date_last_stage_update,
                  CAST(d.d AS TIMESTAMP)) BETWEEN
                  CAST(CAST(date_trunc('week', d.d) AS DATE) - 7 AS TIMESTAMP)
                  AND CAST(CAST(date_trunc('week', d.d) AS DATE) - 1 AS TIMESTAMP))
                  AS nbr_done_lastwk
    FROM counted c CROSS JOIN days d
    GROUP BY d.d, c.user_id, c.project_id, c.company_id
)
SELECT as_of, user_id, project_id, company_id, nbr_open, nbr_open_delay, nbr_done_month,
       nbr_done_lastwk
FROM per_day WHERE nbr_open + nbr_done_month + nbr_done_lastwk > 0"""
)

APPROX_OWNERS_EXACT_SQL = """
SELECT t.stage_id, any_value(s.name) AS name, CAST(count(DISTINCT t.user_id) AS BIGINT) AS approx_owners
FROM project_task t JOIN project_task_type s ON s.id = t.stage_id
WHERE t.active GROUP BY t.stage_id"""

OVERDUE_AGING_BANDS_SQL = (
    "WITH "
    + COUNTED_TASKS_CTE
    + """,
late AS (
    SELECT project_id, DATE '{as_of}' - date_deadline AS days
    FROM counted WHERE NOT is_closed AND date_deadline < DATE '{as_of}'
)
SELECT project_id,
       count(*) FILTER (WHERE days BETWEEN 1 AND 7) AS overdue_1_7,
       count(*) FILTER (WHERE days BETWEEN 8 AND 30) AS overdue_8_30,
       count(*) FILTER (WHERE days BETWEEN 31 AND 90) AS overdue_31_90,
       count(*) FILTER (WHERE days >= 91) AS overdue_over_90,
       count(*) AS delayed
FROM late GROUP BY project_id"""
)

REOPENED_TASKS_SQL = (
    "WITH "
    + COUNTED_TASKS_CTE
    + ", stays AS ("
    + STAGE_STAYS_SQL
    + """)
SELECT s.next_project_id AS project_id, CAST(date_trunc('week', s.left_at) AS DATE) AS week_start,
       count(*) AS reopenings, count(DISTINCT s.task_id) AS tasks
FROM stays s
JOIN project_task_type a ON a.id = s.stage_id
JOIN project_task_type b ON b.id = s.next_stage_id
WHERE s.stage_id IN (SELECT stage_id FROM closed)
  AND s.next_stage_id NOT IN (SELECT stage_id FROM closed)
GROUP BY s.next_project_id, CAST(date_trunc('week', s.left_at) AS DATE)"""
)

DEADLINE_SLIPPAGE_SQL = (
    "WITH moves AS ("
    + DEADLINE_MOVES_SQL
    + """)
SELECT project_id, count(*) AS slips, count(DISTINCT task_id) AS tasks,
       CAST(sum(days) AS BIGINT) AS days_moved, max(days) AS max_days
FROM moves GROUP BY project_id"""
)
