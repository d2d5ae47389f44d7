"""Reports over the task table rebuilt from the change feed.

``point_in_time_status_lines`` answers "what did the status lines say at the
end of that day?" by replaying the feed up to that day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from taskpulse.functions.periods import ReportPeriods
from taskpulse.operators.feed import RANKED_VERSIONS_CTE, tasks_as_of
from taskpulse.operators.stages import DEFAULT_RULE, ClosingRule
from taskpulse.plans.reports import (
    STAGE_OWNERS_CTE,
    STATUS_COUNTERS_CTE,
    status_lines,
)
from taskpulse.sources.tables import TaskTables


def point_in_time_status_lines(
    tables: TaskTables, as_of: dt.date | str, rule: ClosingRule = DEFAULT_RULE
) -> DataFrame:
    """Status lines for ``as_of`` over the tasks as they stood at the end of that day."""
    past = tables.with_tasks(tasks_as_of(tables.task_rows, tables.task_log, as_of))
    return status_lines(past, ReportPeriods(as_of), rule)


# --- SQL statements of the same results, for tests ---------------------------

_LINES_SELECT = """
SELECT CAST(row_number() OVER (ORDER BY user_id NULLS LAST, project_id NULLS LAST,
                               company_id NULLS LAST) AS BIGINT) AS id,
       user_id, project_id, nbr_open, nbr_open_delay, nbr_done_month, nbr_done_lastwk, company_id
FROM lines"""

_UNTIL = "WHERE write_date < CAST(DATE '{as_of}' + 1 AS TIMESTAMP)"

POINT_IN_TIME_STATUS_LINES_SQL = (
    "WITH "
    + RANKED_VERSIONS_CTE.replace("{row_filter}", _UNTIL).replace("{change_filter}", _UNTIL)
    + ","
    + STATUS_COUNTERS_CTE.replace("FROM project_task t", "FROM merged t")
    + _LINES_SELECT
)

_MERGED = RANKED_VERSIONS_CTE.replace("{row_filter}", "").replace("{change_filter}", "")

MERGED_STATUS_LINES_SQL = (
    "WITH "
    + _MERGED
    + ","
    + STATUS_COUNTERS_CTE.replace("FROM project_task t", "FROM merged t")
    + _LINES_SELECT
)

MERGED_STATUS_COUNTERS_SQL = (
    "WITH "
    + _MERGED
    + ","
    + STATUS_COUNTERS_CTE.replace("FROM project_task t", "FROM merged t")
    + "\nSELECT user_id, project_id, company_id, nbr_open, nbr_open_delay, nbr_done_month,"
    + " nbr_done_lastwk FROM lines"
)

MERGED_STATUS_OVERVIEW_SQL = (
    "WITH "
    + _MERGED
    + ","
    + STAGE_OWNERS_CTE.replace("FROM project_task t", "FROM merged t")
    + """
SELECT CAST(row_number() OVER (ORDER BY sequence NULLS LAST, stage_id, user_id NULLS LAST)
            AS BIGINT) AS id,
       stage_id, name, user_id, login
FROM overview"""
)

