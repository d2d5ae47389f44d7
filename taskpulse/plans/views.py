"""Publishing the overview and the lines as named views for SQL users.

The views are SQL text over the input tables, either Parquet folders or
catalog tables, so whoever queries them reads the tables as they are at that
moment. Rows are numbered 1..n within a fixed number of hash buckets, whose
offsets come from a running sum over the buckets; no task sorts a whole view.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from taskpulse.functions.periods import to_date
from taskpulse.operators.stages import DEFAULT_RULE, ClosingRule
from taskpulse.sources.tables import table_path

OVERVIEW_VIEW = "status_overview"
LINES_VIEW = "status_lines"
VIEW_TABLES = (
    "project_task",
    "project_task_type",
    "project_task_type_rel",
    "project_project",
    "res_users",
)

# Numbers the rows of the CTE ``report``, whose rows differ in {keys}.
_NUMBERED = """,
dealt AS (SELECT *, xxhash64({keys}) & 1023 AS bucket FROM report),
offsets AS (
    SELECT bucket, sum(size) OVER (ORDER BY bucket) - size AS offset
    FROM (SELECT bucket, count(*) AS size FROM dealt GROUP BY bucket)
)
SELECT offset + row_number() OVER (PARTITION BY bucket ORDER BY {keys}) AS id, {columns}
FROM dealt JOIN offsets USING (bucket)"""

OVERVIEW_VIEW_SQL = """
WITH owners AS (SELECT DISTINCT stage_id, user_id FROM {project_task} WHERE active),
report AS (
    SELECT o.stage_id, s.name, o.user_id, u.login
    FROM owners o
    JOIN {project_task_type} s ON s.id = o.stage_id
    LEFT JOIN {res_users} u ON u.id = o.user_id
)""" + _NUMBERED.format(keys="stage_id, user_id", columns="stage_id, name, user_id, login")

LINES_VIEW_SQL = """
WITH closed AS (
    SELECT DISTINCT r.type_id
    FROM {project_task_type_rel} r
    JOIN {project_project} p ON p.id = r.project_id
    JOIN {project_task_type} s ON s.id = r.type_id
    WHERE {closes}
),
counted AS (
    SELECT t.user_id, t.project_id, t.company_id, c.type_id IS NOT NULL AS is_closed,
           t.date_deadline < {day} AS is_late,
           coalesce(CAST(t.date_last_stage_update AS TIMESTAMP_NTZ), CAST({day} AS TIMESTAMP_NTZ)) AS finished
    FROM {project_task} t
    JOIN {project_task_type} s ON s.id = t.stage_id
    LEFT JOIN closed c ON c.type_id = t.stage_id
    WHERE t.active
),
report AS (
    SELECT user_id, project_id, company_id,
           count_if(NOT is_closed) AS nbr_open,
           count_if(NOT is_closed AND is_late) AS nbr_open_delay,
           count_if(is_closed AND finished BETWEEN CAST(trunc({day}, 'MONTH') AS TIMESTAMP_NTZ)
                                               AND CAST(last_day({day}) AS TIMESTAMP_NTZ)) AS nbr_done_month,
           count_if(is_closed AND finished BETWEEN CAST(trunc({day}, 'WEEK') - 7 AS TIMESTAMP_NTZ)
                                               AND CAST(trunc({day}, 'WEEK') - 1 AS TIMESTAMP_NTZ)) AS nbr_done_lastwk
    FROM counted
    GROUP BY user_id, project_id, company_id
    HAVING greatest(nbr_open, nbr_open_delay, nbr_done_month, nbr_done_lastwk) > 0
)""" + _NUMBERED.format(
    keys="user_id, project_id, company_id",
    columns="user_id, project_id, nbr_open, nbr_open_delay, nbr_done_month, nbr_done_lastwk, company_id",
)


def _closes(rule: ClosingRule) -> str:
    by_sequence = f"s.sequence >= {rule.min_sequence}"
    ids = ", ".join(str(i) for i in rule.stage_ids)
    return f"(s.id IN ({ids}) OR {by_sequence})" if ids else by_sequence


def _create_views(
    spark: SparkSession,
    create: str,
    source: Callable[[str], str],
    as_of: dt.date | str | None,
    rule: ClosingRule,
) -> None:
    """Run ``create`` (up to the view's name) for both views over the tables that ``source`` names."""
    day = to_date(as_of)
    values = {name: source(name) for name in VIEW_TABLES}
    values |= {"day": f"DATE '{day}'" if day else "current_date()", "closes": _closes(rule)}
    spark.sql(f"{create}{OVERVIEW_VIEW} AS {OVERVIEW_VIEW_SQL.format(**values)}")
    spark.sql(f"{create}{LINES_VIEW} AS {LINES_VIEW_SQL.format(**values)}")


def publish_views(
    spark: SparkSession,
    location: str,
    as_of: dt.date | str | None = None,
    rule: ClosingRule = DEFAULT_RULE,
) -> None:
    """Register (or replace) both views in this session, over the tables stored under ``location``.

    Without ``as_of`` the lines are those of the day on which they are queried.
    """
    _create_views(
        spark, "CREATE OR REPLACE TEMPORARY VIEW ", lambda name: f"parquet.`{table_path(location, name)}`", as_of, rule
    )


def publish_catalog_views(
    spark: SparkSession,
    database: str,
    as_of: dt.date | str | None = None,
    rule: ClosingRule = DEFAULT_RULE,
) -> None:
    """Create (or replace) both as permanent views of ``database``, which holds the input tables.

    Every session of the catalog can query them, also after this one has ended.
    """
    _create_views(spark, f"CREATE OR REPLACE VIEW {database}.", lambda name: f"{database}.{name}", as_of, rule)


def register_tables(spark: SparkSession, location: str, database: str) -> None:
    """Create ``database`` with the stored tables under ``location`` as external tables."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in VIEW_TABLES:
        spark.sql(f"CREATE TABLE {database}.{name} USING parquet LOCATION '{table_path(location, name)}'")


def published_lines(spark: SparkSession, view: str = LINES_VIEW) -> DataFrame:
    """Every row of a published lines view."""
    return spark.sql(f"SELECT * FROM {view}")
