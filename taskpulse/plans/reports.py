"""The four status reports: overview, lines, drill-down and export.

Row ids follow a fixed key order (ascending, NULLs last), which is one of the
numberings the reports allow and makes results comparable run to run:

* overview: stage sequence, stage id, owner id;
* lines: owner id, project id, company id;
* export: partner id, analytic account id, company id.

``with_id=False`` skips the numbering, which keeps every plan lazy and lets
later filters reach the Parquet scan; ``numbered_lines`` and
``numbered_overview`` then number what a filter has left.

Each ``*_SQL`` constant states what a report returns as plain SQL over the
input tables (``{as_of}`` is an ISO date); tests run it in DuckDB and compare.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskpulse.functions.periods import ReportPeriods
from taskpulse.operators.counters import COUNTERS, GROUP_KEYS, status_counters
from taskpulse.operators.numbering import with_dense_ids
from taskpulse.operators.stages import DEFAULT_RULE, ClosingRule, stage_table
from taskpulse.operators.tasks import COUNTED_TASKS_CTE, active_tasks, counted_tasks
from taskpulse.sources.tables import TaskTables

LINE_COLUMNS = ("id", "user_id", "project_id", *COUNTERS, "company_id")
OVERVIEW_COLUMNS = ("id", "stage_id", "name", "user_id", "login")
EXPORT_LABELS = {
    "nbr_open": "Open",
    "nbr_open_delay": "Delay",
    "nbr_done_month": "Finish-Month",
    "nbr_done_lastwk": "Finish-Week",
}
EXPORT_COLUMNS = ("id", "User", "Project", *EXPORT_LABELS.values())


def line_order() -> list[Column]:
    return [F.asc_nulls_last(k) for k in GROUP_KEYS]


def overview_order() -> list[Column]:
    return [F.asc_nulls_last("sequence"), F.asc("stage_id"), F.asc_nulls_last("user_id")]


def export_order() -> list[Column]:
    return [F.asc_nulls_last(k) for k in ("partner_id", "analytic_account_id", "company_id")]


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Status lines, all or a selection, with ids 1..n."""
    return with_dense_ids(lines, line_order()).select(*LINE_COLUMNS)


def numbered_overview(rows: DataFrame) -> DataFrame:
    """Rows of :func:`stage_owners`, all or a selection, as an overview with ids 1..n."""
    return with_dense_ids(rows, overview_order()).select(*OVERVIEW_COLUMNS)


def status_lines(
    tables: TaskTables,
    periods: ReportPeriods,
    rule: ClosingRule = DEFAULT_RULE,
    with_id: bool = True,
) -> DataFrame:
    """Open, delayed, finished-this-month and finished-last-week counts.

    One row per (owner, project, company) with some counter above zero;
    NULL owner, project or company are groups of their own.
    """
    lines = status_counters(counted_tasks(tables, rule), periods)
    return numbered_lines(lines) if with_id else lines.select(*LINE_COLUMNS[1:])


def owner_stage_pairs(tables: TaskTables) -> DataFrame:
    """Distinct (user_id, stage_id) of active tasks; NULLs and unknowns kept.

    The distinct runs as a two-phase aggregation, so an owner holding a large
    share of all tasks is collapsed on the map side.
    """
    return active_tasks(tables.tasks).select("user_id", "stage_id").distinct()


def with_logins(df: DataFrame, tables: TaskTables) -> DataFrame:
    """Add each owner's login; NULL when the owner is NULL or unknown."""
    users = tables.users.select(F.col("id").alias("user_id"), "login")
    return df.join(users, "user_id", "left")


def stage_owners(tables: TaskTables) -> DataFrame:
    """Owner-stage pairs of active tasks in known stages, with stage and login."""
    pairs = owner_stage_pairs(tables).join(stage_table(tables), "stage_id")
    return with_logins(pairs, tables).select(
        "stage_id", F.col("stage_name").alias("name"), "sequence", "user_id", "login"
    )


def status_overview(tables: TaskTables, with_id: bool = True) -> DataFrame:
    """Distinct owners of active tasks in each known stage, with name and login."""
    rows = stage_owners(tables)
    return numbered_overview(rows) if with_id else rows.select(*OVERVIEW_COLUMNS[1:])


def workflow_order(tables: TaskTables) -> DataFrame:
    """The overview with its position in workflow order and the stage sequence."""
    rows = with_dense_ids(stage_owners(tables), overview_order(), id_col="pos")
    return rows.select("pos", "stage_id", "name", "user_id", "login", "sequence")


def owner_drilldown(lines: DataFrame, selection: Iterable[Sequence[int | None]]) -> DataFrame:
    """Lines of the owner behind the selected overview rows.

    ``selection`` lists overview rows as (stage_id, user_id) pairs; their stages
    are ignored. No selection returns every line, one owner (NULL meaning
    unassigned) returns that owner's lines, and two different owners return
    nothing. The selection is what a user picked on screen, so it is handled
    on the driver; the lines stay distributed.
    """
    owners = {row[1] for row in selection}
    if not owners:
        return lines
    if len(owners) > 1:
        return lines.where(F.lit(False))
    (owner,) = owners
    return lines.where(F.col("user_id").eqNullSafe(F.lit(owner).cast("bigint")))


def named_lines(lines: DataFrame, tables: TaskTables) -> DataFrame:
    """Lines with owner partner and project account names; unknowns dropped."""
    users = tables.users.select(F.col("id").alias("user_id"), "partner_id")
    partners = tables.partners.select(F.col("id").alias("partner_id"), F.col("name").alias("User"))
    projects = tables.projects.select(F.col("id").alias("project_id"), "analytic_account_id")
    accounts = tables.accounts.select(
        F.col("id").alias("analytic_account_id"), F.col("name").alias("Project")
    )
    return (
        lines.join(users, "user_id")
        .join(partners, "partner_id")
        .join(projects, "project_id")
        .join(accounts, "analytic_account_id")
    )


def owner_names(lines: DataFrame, tables: TaskTables) -> DataFrame:
    """Lines with the owner's person name, through the user's partner."""
    users = tables.users.select(F.col("id").alias("user_id"), "partner_id")
    partners = tables.partners.select(F.col("id").alias("partner_id"), F.col("name").alias("User"))
    return lines.join(users, "user_id").join(partners, "partner_id").select(
        *GROUP_KEYS, "partner_id", "User"
    )


def project_names(lines: DataFrame, tables: TaskTables) -> DataFrame:
    """Lines with the project's name, through its analytic account."""
    projects = tables.projects.select(F.col("id").alias("project_id"), "analytic_account_id")
    accounts = tables.accounts.select(
        F.col("id").alias("analytic_account_id"), F.col("name").alias("Project")
    )
    return lines.join(projects, "project_id").join(accounts, "analytic_account_id").select(
        *GROUP_KEYS, "analytic_account_id", "Project"
    )


def export_totals(
    tables: TaskTables, periods: ReportPeriods, rule: ClosingRule = DEFAULT_RULE
) -> DataFrame:
    """Counters summed per partner, analytic account and company.

    Users sharing a partner merge, as do projects sharing an account; equal
    names alone do not.
    """
    return totals_of_lines(status_lines(tables, periods, rule, with_id=False), tables)


def totals_of_lines(lines: DataFrame, tables: TaskTables) -> DataFrame:
    """Export totals from status lines already computed (with or without ids).

    Lines are mapped to partner and account ids and summed on those ids alone
    (a hash aggregation of numbers); the partner and account names are joined
    to the totals afterwards. Lines whose owner, partner, project or account
    is unknown drop out, as they have no name to show.
    """
    users = tables.users.select(F.col("id").alias("user_id"), "partner_id")
    projects = tables.projects.select(F.col("id").alias("project_id"), "analytic_account_id")
    partners = tables.partners.select(F.col("id").alias("partner_id"), F.col("name").alias("User"))
    accounts = tables.accounts.select(
        F.col("id").alias("analytic_account_id"), F.col("name").alias("Project")
    )
    keyed = lines.select(*GROUP_KEYS, *COUNTERS).join(users, "user_id").join(projects, "project_id")
    sums = keyed.groupBy("partner_id", "analytic_account_id", "company_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in COUNTERS]
    )
    return (
        sums.join(partners, "partner_id")
        .join(accounts, "analytic_account_id")
        .select("partner_id", "analytic_account_id", "company_id", "User", "Project", *COUNTERS)
    )


def export_rows(
    tables: TaskTables,
    periods: ReportPeriods,
    rule: ClosingRule = DEFAULT_RULE,
    with_id: bool = True,
) -> DataFrame:
    """The export: counters by person and project name, under report labels."""
    return export_of_totals(export_totals(tables, periods, rule), with_id)


def export_labels(totals: DataFrame) -> DataFrame:
    """Export totals under their report labels: User, Project and the four counters."""
    labelled = [F.col(c).alias(label) for c, label in EXPORT_LABELS.items()]
    return totals.select("User", "Project", *labelled)


def export_of_totals(totals: DataFrame, with_id: bool = True) -> DataFrame:
    """Number export totals and give them their report labels."""
    numbered = with_dense_ids(totals, export_order()) if with_id else totals
    labelled = [F.col(c).alias(label) for c, label in EXPORT_LABELS.items()]
    cols = [F.col("id")] if with_id else []
    return numbered.select(*cols, "User", "Project", *labelled)


# --- SQL statements of the same results, for tests ---------------------------

# Status lines without id: each counter counted on its own, then combined.
STATUS_COUNTERS_CTE = (
    COUNTED_TASKS_CTE
    + """,
measures AS (
    SELECT user_id, project_id, company_id, count(*) AS a, 0 AS b, 0 AS c, 0 AS d
    FROM counted WHERE NOT is_closed GROUP BY user_id, project_id, company_id
    UNION ALL
    SELECT user_id, project_id, company_id, 0, count(*), 0, 0
    FROM counted WHERE NOT is_closed AND date_deadline < DATE '{as_of}'
    GROUP BY user_id, project_id, company_id
    UNION ALL
    SELECT user_id, project_id, company_id, 0, 0, count(*), 0
    FROM counted, bounds WHERE is_closed
      AND coalesce(date_last_stage_update, today) BETWEEN month_lo AND month_hi
    GROUP BY user_id, project_id, company_id
    UNION ALL
    SELECT user_id, project_id, company_id, 0, 0, 0, count(*)
    FROM counted, bounds WHERE is_closed
      AND coalesce(date_last_stage_update, today) BETWEEN week_lo AND week_hi
    GROUP BY user_id, project_id, company_id
),
lines AS (
    SELECT user_id, project_id, company_id,
           CAST(sum(a) AS BIGINT) AS nbr_open, CAST(sum(b) AS BIGINT) AS nbr_open_delay,
           CAST(sum(c) AS BIGINT) AS nbr_done_month, CAST(sum(d) AS BIGINT) AS nbr_done_lastwk
    FROM measures GROUP BY user_id, project_id, company_id
)"""
)

STATUS_LINES_SQL = (
    "WITH "
    + STATUS_COUNTERS_CTE
    + """
SELECT CAST(row_number() OVER (ORDER BY user_id NULLS LAST, project_id NULLS LAST,
                               company_id NULLS LAST) AS BIGINT) AS id,
       user_id, project_id, nbr_open, nbr_open_delay, nbr_done_month, nbr_done_lastwk, company_id
FROM lines"""
)

STAGE_OWNERS_CTE = """
pairs AS (
    SELECT DISTINCT t.user_id, t.stage_id FROM project_task t WHERE t.active
),
overview AS (
    SELECT p.stage_id, s.name, s.sequence, p.user_id, u.login
    FROM pairs p
    JOIN project_task_type s ON s.id = p.stage_id
    LEFT JOIN res_users u ON u.id = p.user_id
)"""

STATUS_OVERVIEW_SQL = (
    "WITH "
    + STAGE_OWNERS_CTE
    + """
SELECT CAST(row_number() OVER (ORDER BY sequence NULLS LAST, stage_id, user_id NULLS LAST)
            AS BIGINT) AS id,
       stage_id, name, user_id, login
FROM overview"""
)

WORKFLOW_ORDER_SQL = (
    "WITH "
    + STAGE_OWNERS_CTE
    + """
SELECT CAST(row_number() OVER (ORDER BY sequence NULLS LAST, stage_id, user_id NULLS LAST)
            AS BIGINT) AS pos,
       stage_id, name, user_id, login, sequence
FROM overview"""
)

STAGE_OWNERS_SQL = (
    "WITH " + STAGE_OWNERS_CTE + "\nSELECT stage_id, name, sequence, user_id, login FROM overview"
)

EXPORT_TOTALS_CTE = (
    STATUS_COUNTERS_CTE
    + """,
totals AS (
    SELECT p.id AS partner_id, aa.id AS analytic_account_id, l.company_id,
           p.name AS "User", aa.name AS "Project",
           CAST(sum(l.nbr_open) AS BIGINT) AS nbr_open,
           CAST(sum(l.nbr_open_delay) AS BIGINT) AS nbr_open_delay,
           CAST(sum(l.nbr_done_month) AS BIGINT) AS nbr_done_month,
           CAST(sum(l.nbr_done_lastwk) AS BIGINT) AS nbr_done_lastwk
    FROM lines l
    JOIN res_users u ON u.id = l.user_id
    JOIN res_partner p ON p.id = u.partner_id
    JOIN project_project pp ON pp.id = l.project_id
    JOIN account_analytic_account aa ON aa.id = pp.analytic_account_id
    GROUP BY p.id, aa.id, l.company_id, p.name, aa.name
)"""
)

EXPORT_TOTALS_SQL = "WITH " + EXPORT_TOTALS_CTE + "\nSELECT * FROM totals"

EXPORT_ROWS_SQL = (
    "WITH "
    + EXPORT_TOTALS_CTE
    + """
SELECT CAST(row_number() OVER (ORDER BY partner_id NULLS LAST, analytic_account_id NULLS LAST,
                               company_id NULLS LAST) AS BIGINT) AS id,
       "User", "Project", nbr_open AS "Open", nbr_open_delay AS "Delay",
       nbr_done_month AS "Finish-Month", nbr_done_lastwk AS "Finish-Week"
FROM totals"""
)

OWNER_NAMES_SQL = (
    "WITH "
    + STATUS_COUNTERS_CTE
    + """
SELECT l.user_id, l.project_id, l.company_id, u.partner_id, p.name AS "User"
FROM lines l JOIN res_users u ON u.id = l.user_id JOIN res_partner p ON p.id = u.partner_id"""
)

PROJECT_NAMES_SQL = (
    "WITH "
    + STATUS_COUNTERS_CTE
    + """
SELECT l.user_id, l.project_id, l.company_id, pp.analytic_account_id, aa.name AS "Project"
FROM lines l JOIN project_project pp ON pp.id = l.project_id
JOIN account_analytic_account aa ON aa.id = pp.analytic_account_id"""
)

STATUS_LINES_CALENDAR_SQL = (
    "WITH "
    + COUNTED_TASKS_CTE
    + """,
whole_days AS (
    SELECT month_lo, CAST(CAST(date_trunc('month', DATE '{as_of}') AS DATE)
                          + INTERVAL 1 MONTH AS TIMESTAMP) AS month_end,
           week_lo, CAST(CAST(date_trunc('week', DATE '{as_of}') AS DATE) AS TIMESTAMP) AS week_end,
           today
    FROM bounds
),
lines AS (
    SELECT user_id, project_id, company_id,
           count(*) FILTER (WHERE NOT is_closed) AS nbr_open,
           count(*) FILTER (WHERE NOT is_closed AND date_deadline < DATE '{as_of}') AS nbr_open_delay,
           count(*) FILTER (WHERE is_closed AND coalesce(date_last_stage_update, today) >= month_lo
                            AND coalesce(date_last_stage_update, today) < month_end) AS nbr_done_month,
           count(*) FILTER (WHERE is_closed AND coalesce(date_last_stage_update, today) >= week_lo
                            AND coalesce(date_last_stage_update, today) < week_end) AS nbr_done_lastwk
    FROM counted, whole_days
    GROUP BY user_id, project_id, company_id
    HAVING nbr_open + nbr_done_month + nbr_done_lastwk > 0
)
SELECT CAST(row_number() OVER (ORDER BY user_id NULLS LAST, project_id NULLS LAST,
                               company_id NULLS LAST) AS BIGINT) AS id,
       user_id, project_id, nbr_open, nbr_open_delay, nbr_done_month, nbr_done_lastwk, company_id
FROM lines"""
)

DISTINCT_OWNER_STAGES_SQL = """
SELECT p.user_id, p.stage_id, u.login
FROM (SELECT DISTINCT user_id, stage_id FROM project_task WHERE active) p
LEFT JOIN res_users u ON u.id = p.user_id"""

STATUS_REPORT_SNAPSHOT_SQL = (
    "SELECT DATE '{as_of}' AS report_date, * FROM (" + STATUS_LINES_SQL + ")"
)

EXPORT_LABELS_SQL = (
    "WITH "
    + EXPORT_TOTALS_CTE
    + """
SELECT "User", "Project", nbr_open AS "Open", nbr_open_delay AS "Delay",
       nbr_done_month AS "Finish-Month", nbr_done_lastwk AS "Finish-Week"
FROM totals"""
)
