"""taskpulse: project-task status reporting on Apache Spark.

The library turns the task tables of a project-management database (tasks,
workflow stages, stage-project links, projects, analytic accounts, users,
partners, companies and the task change feed) into the status reports a team
lead reads every morning:

* the stage-owner overview (who owns active work in each stage),
* the status lines (open, delayed, finished-this-month and finished-last-week
  task counts per owner, project and company),
* the drill-down to one owner and the export by person and project name,

plus the building blocks these are made of, search helpers, totals, task
lists behind each counter, change-feed merging and streaming upkeep.

Every function is DataFrame in, DataFrame out, and every report takes an
explicit report date so that its result is reproducible.
"""

from taskpulse.functions.periods import ReportPeriods
from taskpulse.sources.tables import TaskTables, read_task_tables

__all__ = ["ReportPeriods", "TaskTables", "read_task_tables"]
