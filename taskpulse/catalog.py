"""Ready-to-run jobs: each reads the task tables under a location and runs one query.

Every job takes ``(spark, location)``: ``location`` is a folder holding one
Parquet table per input (``project_task.parquet``, ``project_task_type.parquet``
and so on). Parameters are fixed to the catalogue's standard values below so
that each job is reproducible; call the functions in :mod:`taskpulse.plans`,
:mod:`taskpulse.operators` and :mod:`taskpulse.streaming` directly to choose
your own.
"""

from __future__ import annotations

import datetime as dt
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession

from taskpulse.functions.periods import CALENDAR, ReportPeriods
from taskpulse.operators import counters as C
from taskpulse.operators import feed as FD
from taskpulse.operators import quality as QA
from taskpulse.operators import stages as S
from taskpulse.operators import tasks as T
from taskpulse.operators import timeline as TL
from taskpulse.operators.numbering import with_dense_ids, work_dir
from taskpulse.plans import flow as W
from taskpulse.plans import reports as R
from taskpulse.plans import search as Q
from taskpulse.plans import totals as A
from taskpulse.plans import views as V
from taskpulse.plans.export import export_json_files as _export_json_files
from taskpulse.plans.export import export_json_pages as _export_json_pages
from taskpulse.plans.export import read_export_json
from taskpulse.plans.history import point_in_time_status_lines as _point_in_time
from taskpulse.plans.handovers import handover_rank as _handover_rank
from taskpulse.plans.pace import backlog_forecast as _backlog_forecast
from taskpulse.plans.pace import time_to_finish_curve as _time_to_finish_curve
from taskpulse.plans.paths import days_to_done_by_stage as _days_to_done_by_stage
from taskpulse.plans.paths import stage_path_patterns as _stage_path_patterns
from taskpulse.plans.people import person_totals as _person_totals
from taskpulse.plans.pseudonyms import write_pseudonymised_tables
from taskpulse.plans.risk import delay_risk as _delay_risk
from taskpulse.plans.sessions import work_sessions as _work_sessions
from taskpulse.plans.shifts import flow_change_points as _flow_change_points
from taskpulse.plans.sketches import overdue_quantiles, store_overdue_summaries
from taskpulse.plans.snapshot import status_report_snapshot as _snapshot
from taskpulse.sources.tables import read_task_tables, table_path
from taskpulse.sources.tables import scan_sources as _scan_sources
from taskpulse.streaming import feed as ST

# The catalogue's standard parameters.
REPORT_DATE = dt.date(2024, 12, 4)
COMPARE_FROM = dt.date(2024, 11, 27)
RANGE_START = dt.date(2024, 11, 25)
RANGE_END = dt.date(2024, 12, 8)
TREND_START = dt.date(2024, 10, 1)
MY_UID = 2
NAME_TERM = "DONE"
LOGIN_TERM = "Corp"
OWNER_LOGIN_TERM = "SUPPORT"
SELECTED_USER_IDS = (1, 2, 3)
SELECTED_STAGE_IDS = (1, 2, 3, 7, 9)
DRILLDOWN_SELECTION = ((3, 2), (1, 2))
TOP_K = 10
STALE_DAYS = 30
PAGE_SIZE = 100
LATE_AFTER = dt.timedelta(hours=1)
SESSION_GAP = dt.timedelta(hours=2)
PATTERN_MIN_TASKS = 20
FLOW_START, FLOW_END = dt.date(2024, 9, 1), dt.date(2024, 12, 31)
SHIFT_PENALTY = 5.0
PACE_WEEKS = 12
PROJECT_SETS = {"largest": (1, 2, 3), "first": (1,), "without project": (None,), "unknown": (-1,)}

# The same parameters as text, for the SQL statements that state the results.
SQL_PARAMS = {
    "as_of": REPORT_DATE.isoformat(),
    "d1": COMPARE_FROM.isoformat(),
    "d2": REPORT_DATE.isoformat(),
    "start": RANGE_START.isoformat(),
    "end": RANGE_END.isoformat(),
    "trend_start": TREND_START.isoformat(),
    "uid": str(MY_UID),
    "name_term": NAME_TERM,
    "login_term": LOGIN_TERM,
    "owner_login_term": OWNER_LOGIN_TERM,
    "user_ids": ", ".join(str(i) for i in SELECTED_USER_IDS),
    "stage_ids": ", ".join(str(i) for i in SELECTED_STAGE_IDS),
    "drill_uid": str(DRILLDOWN_SELECTION[0][1]),
    "k": str(TOP_K),
    "page_size": str(PAGE_SIZE),
    "days": str(STALE_DAYS),
    "gap_minutes": str(SESSION_GAP // dt.timedelta(minutes=1)),
    "late_after_us": str(int(LATE_AFTER.total_seconds() * 1_000_000)),
}


def _periods(bounds: str = "midnight") -> ReportPeriods:
    return ReportPeriods(REPORT_DATE, bounds)


def _counted(spark: SparkSession, location: str) -> DataFrame:
    return T.counted_tasks(read_task_tables(spark, location))


# --- sources ---------------------------------------------------------------


def scan_sources(spark: SparkSession, location: str) -> DataFrame:
    """Row count of each of the seven report tables, read with their declared types."""
    return _scan_sources(read_task_tables(spark, location))


# --- stages ----------------------------------------------------------------


def stage_project_links(spark: SparkSession, location: str) -> DataFrame:
    """Which stages each existing project uses, with the stage's sequence."""
    return S.stage_project_links(read_task_tables(spark, location))


def closing_stage_links(spark: SparkSession, location: str) -> DataFrame:
    """Links of existing projects to stages that close tasks by id or sequence."""
    return S.closing_stage_links(read_task_tables(spark, location))


def closed_stages(spark: SparkSession, location: str) -> DataFrame:
    """The stage ids that count as closed for every project."""
    return S.closed_stages(read_task_tables(spark, location))


def stage_closure_flags(spark: SparkSession, location: str) -> DataFrame:
    """Every stage with its closed flag."""
    return S.stage_closure_flags(read_task_tables(spark, location))


def stage_rank(spark: SparkSession, location: str) -> DataFrame:
    """Each project's stages ranked from last to first by sequence."""
    return S.stage_rank(read_task_tables(spark, location))


# --- task filters ----------------------------------------------------------


def active_tasks(spark: SparkSession, location: str) -> DataFrame:
    """Tasks whose active flag is true."""
    tasks = read_task_tables(spark, location).tasks
    return T.active_tasks(tasks).select("id", "user_id", "project_id", "company_id", "stage_id")


def staged_tasks(spark: SparkSession, location: str) -> DataFrame:
    """Tasks whose stage exists, with the stage's name and sequence."""
    return T.staged_tasks(read_task_tables(spark, location))


def open_tasks(spark: SparkSession, location: str) -> DataFrame:
    """Counted tasks (active, known stage) in an open stage."""
    return T.open_tasks(_counted(spark, location)).select(
        "id", "user_id", "project_id", "company_id", "stage_id", "date_deadline"
    )


def closed_tasks(spark: SparkSession, location: str) -> DataFrame:
    """Counted tasks in a closed stage."""
    return T.closed_tasks(_counted(spark, location)).select(
        "id", "user_id", "project_id", "company_id", "stage_id", "date_last_stage_update"
    )


def past_deadline(spark: SparkSession, location: str) -> DataFrame:
    """Tasks due before the report date."""
    return T.past_deadline(read_task_tables(spark, location).tasks, _periods())


def changed_this_month(spark: SparkSession, location: str) -> DataFrame:
    """Tasks whose finish time falls in the report month."""
    return T.changed_this_month(read_task_tables(spark, location).tasks, _periods())


def changed_last_week(spark: SparkSession, location: str) -> DataFrame:
    """Tasks whose finish time falls in the week before the report week."""
    return T.changed_last_week(read_task_tables(spark, location).tasks, _periods())


def fill_defaults(spark: SparkSession, location: str) -> DataFrame:
    """Each task's finish time and deadline with missing values set to the report date."""
    return T.fill_defaults(read_task_tables(spark, location).tasks, _periods())


def month_bounds(spark: SparkSession, location: str) -> DataFrame:
    """Each deadline with the bounds of its month as the month counter compares them."""
    return T.deadline_month_bounds(read_task_tables(spark, location).tasks)


def last_week_bounds(spark: SparkSession, location: str) -> DataFrame:
    """Each deadline with the Monday and Sunday of the week before its week."""
    return T.deadline_last_week_bounds(read_task_tables(spark, location).tasks)


def owner_logins(spark: SparkSession, location: str) -> DataFrame:
    """Active tasks with their owner's login, unassigned tasks kept."""
    return T.owner_logins(read_task_tables(spark, location))


def delayed_task_list(spark: SparkSession, location: str) -> DataFrame:
    """The open tasks behind the delayed counter, with days overdue."""
    return T.delayed_task_list(_counted(spark, location), _periods())


def finished_task_list(spark: SparkSession, location: str) -> DataFrame:
    """The closed tasks behind the two finished counters, with both period flags."""
    return T.finished_task_list(_counted(spark, location), _periods())


def stale_open_tasks(spark: SparkSession, location: str) -> DataFrame:
    """Open tasks whose stage has not changed for the standard number of days."""
    return T.stale_open_tasks(_counted(spark, location), _periods(), STALE_DAYS)


# --- counters --------------------------------------------------------------


def count_open(spark: SparkSession, location: str) -> DataFrame:
    """Open counted tasks per owner, project and company."""
    return C.count_open(_counted(spark, location))


def count_delayed(spark: SparkSession, location: str) -> DataFrame:
    """Open counted tasks past their deadline per owner, project and company."""
    return C.count_delayed(_counted(spark, location), _periods())


def count_done_month(spark: SparkSession, location: str) -> DataFrame:
    """Closed counted tasks finished in the report month per owner, project and company."""
    return C.count_done_month(_counted(spark, location), _periods())


def count_done_last_week(spark: SparkSession, location: str) -> DataFrame:
    """Closed counted tasks finished last week per owner, project and company."""
    return C.count_done_last_week(_counted(spark, location), _periods())


def _stacked(spark: SparkSession, location: str) -> DataFrame:
    return C.unfold_counters(C.status_counters(_counted(spark, location), _periods()))


def stack_counters(spark: SparkSession, location: str) -> DataFrame:
    """The four partial counts stacked, each padded with zeros."""
    return _stacked(spark, location)


def merge_counters(spark: SparkSession, location: str) -> DataFrame:
    """The stacked partial counts summed per owner, project and company."""
    return C.merge_counters(_stacked(spark, location))


# --- reports ---------------------------------------------------------------


def status_lines(spark: SparkSession, location: str) -> DataFrame:
    """The status lines: four counters per owner, project and company, numbered."""
    return R.status_lines(read_task_tables(spark, location), _periods())


def status_lines_calendar(spark: SparkSession, location: str) -> DataFrame:
    """The status lines with periods that take whole last days."""
    return R.status_lines(read_task_tables(spark, location), _periods(CALENDAR))


def row_ids(spark: SparkSession, location: str) -> DataFrame:
    """The status lines numbered 1..n by owner, project and company."""
    lines = R.status_lines(read_task_tables(spark, location), _periods(), with_id=False)
    return with_dense_ids(lines, R.line_order()).select(*R.LINE_COLUMNS)


def status_overview(spark: SparkSession, location: str) -> DataFrame:
    """Distinct owners of active tasks in each known stage, numbered in workflow order."""
    return R.status_overview(read_task_tables(spark, location))


def stage_owners(spark: SparkSession, location: str) -> DataFrame:
    """Owner-stage pairs of active tasks with stage name, sequence and login."""
    return R.stage_owners(read_task_tables(spark, location))


def distinct_owner_stages(spark: SparkSession, location: str) -> DataFrame:
    """Distinct owner and stage of active tasks with the owner's login."""
    tables = read_task_tables(spark, location)
    return R.with_logins(R.owner_stage_pairs(tables), tables).select("user_id", "stage_id", "login")


def workflow_order(spark: SparkSession, location: str) -> DataFrame:
    """The overview with its position in workflow order."""
    return R.workflow_order(read_task_tables(spark, location))


def owner_drilldown(spark: SparkSession, location: str) -> DataFrame:
    """The status lines of the owner behind the standard overview selection."""
    return R.numbered_lines(R.owner_drilldown(_lines(spark, location), DRILLDOWN_SELECTION))


def export_totals(spark: SparkSession, location: str) -> DataFrame:
    """Counters summed per partner, analytic account and company, with names."""
    return R.export_totals(read_task_tables(spark, location), _periods())


def export_rows(spark: SparkSession, location: str) -> DataFrame:
    """The export: counters by person and project name under report labels."""
    return R.export_rows(read_task_tables(spark, location), _periods())


def owner_names(spark: SparkSession, location: str) -> DataFrame:
    """Status lines with the owner's person name."""
    tables = read_task_tables(spark, location)
    return R.owner_names(R.status_lines(tables, _periods(), with_id=False), tables)


def project_names(spark: SparkSession, location: str) -> DataFrame:
    """Status lines with the project's name."""
    tables = read_task_tables(spark, location)
    return R.project_names(R.status_lines(tables, _periods(), with_id=False), tables)


# --- search and display ----------------------------------------------------


def my_tasks(spark: SparkSession, location: str) -> DataFrame:
    """Overview rows of the standard user."""
    return R.numbered_overview(Q.my_tasks(R.stage_owners(read_task_tables(spark, location)), MY_UID))


def unassigned(spark: SparkSession, location: str) -> DataFrame:
    """Overview rows of active tasks without an owner."""
    return R.numbered_overview(Q.unassigned(R.stage_owners(read_task_tables(spark, location))))


def my_or_unassigned(spark: SparkSession, location: str) -> DataFrame:
    """Overview rows of the standard user and of active tasks without an owner."""
    return R.numbered_overview(Q.my_or_unassigned(R.stage_owners(read_task_tables(spark, location)), MY_UID))


def search_text(spark: SparkSession, location: str) -> DataFrame:
    """Overview rows matching the standard stage-name and login terms, ignoring case."""
    rows = R.stage_owners(read_task_tables(spark, location))
    return R.numbered_overview(Q.search_text(rows, NAME_TERM, LOGIN_TERM))


def search_keys(spark: SparkSession, location: str) -> DataFrame:
    """Overview rows of the standard owner and stage ids."""
    rows = R.stage_owners(read_task_tables(spark, location))
    return R.numbered_overview(Q.search_keys(rows, SELECTED_USER_IDS, SELECTED_STAGE_IDS))


def overview_columns(spark: SparkSession, location: str) -> DataFrame:
    """The overview as listed: owner and login."""
    return Q.overview_columns(R.status_overview(read_task_tables(spark, location), with_id=False))


def display_columns(spark: SparkSession, location: str) -> DataFrame:
    """The status lines as listed to a multi-company user."""
    lines = R.status_lines(read_task_tables(spark, location), _periods(), with_id=False)
    return Q.display_columns(lines, multi_company=True)


def owner_search_lines(spark: SparkSession, location: str) -> DataFrame:
    """Status lines of owners whose login contains the standard term."""
    tables = read_task_tables(spark, location)
    lines = R.status_lines(tables, _periods(), with_id=False)
    return R.numbered_lines(Q.owner_search_lines(lines, tables, OWNER_LOGIN_TERM))


# --- totals and triage -----------------------------------------------------


def _lines(spark: SparkSession, location: str) -> DataFrame:
    return R.status_lines(read_task_tables(spark, location), _periods(), with_id=False)


def owner_totals(spark: SparkSession, location: str) -> DataFrame:
    """Status-line counters summed per owner, with the number of lines."""
    return A.totals_by(_lines(spark, location), "user_id")


def project_totals(spark: SparkSession, location: str) -> DataFrame:
    """Status-line counters summed per project, with the number of lines."""
    return A.totals_by(_lines(spark, location), "project_id")


def company_totals(spark: SparkSession, location: str) -> DataFrame:
    """Status-line counters summed per company, with the number of lines."""
    return A.totals_by(_lines(spark, location), "company_id")


def counters_all_levels(spark: SparkSession, location: str) -> DataFrame:
    """Status-line counters at every level, from single lines to the grand total."""
    return A.counters_all_levels(_lines(spark, location))


def owners_by_stage(spark: SparkSession, location: str) -> DataFrame:
    """Number of overview rows per stage."""
    return A.owners_by_stage(read_task_tables(spark, location))


def stage_owner_task_counts(spark: SparkSession, location: str) -> DataFrame:
    """Overview rows with the number of active tasks behind each."""
    return A.stage_owner_task_counts(read_task_tables(spark, location))


def top_owners_by_open(spark: SparkSession, location: str) -> DataFrame:
    """The owners with the most open tasks."""
    return A.top_owners_by_open(read_task_tables(spark, location), _periods(), TOP_K)


def stage_funnel(spark: SparkSession, location: str) -> DataFrame:
    """Counted tasks per project and stage, with the closed flag."""
    return A.stage_funnel(read_task_tables(spark, location))


def unassigned_open_by_project(spark: SparkSession, location: str) -> DataFrame:
    """Open tasks without an owner per project, and how many are delayed."""
    return A.unassigned_open_by_project(read_task_tables(spark, location), _periods())


def approx_owners_per_stage(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct owners of active tasks per stage."""
    return A.approx_owners_per_stage(read_task_tables(spark, location))


def approx_overdue_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate median and 90th percentile of days overdue per project."""
    return A.approx_overdue_quantiles(read_task_tables(spark, location), _periods())


def stage_dwell_times(spark: SparkSession, location: str) -> DataFrame:
    """How long tasks stay in each stage, from consecutive stage moves in the feed."""
    return A.stage_dwell_times(read_task_tables(spark, location))


def deadline_slippage(spark: SparkSession, location: str) -> DataFrame:
    """How often and how far task deadlines were moved later, per project."""
    return A.deadline_slippage(read_task_tables(spark, location))


def reopened_tasks(spark: SparkSession, location: str) -> DataFrame:
    """Moves from a closed stage back to an open one, per project and week."""
    return A.reopened_tasks(read_task_tables(spark, location))


def owner_week_trend(spark: SparkSession, location: str) -> DataFrame:
    """Open and delayed tasks per owner as they stood on each Monday of the standard trend range."""
    return W.owner_week_trend(read_task_tables(spark, location), TREND_START, REPORT_DATE)


def cumulative_flow(spark: SparkSession, location: str) -> DataFrame:
    """Active tasks per stage at the end of every day of the standard range."""
    return W.cumulative_flow(read_task_tables(spark, location), RANGE_START, RANGE_END)


def created_vs_finished(spark: SparkSession, location: str) -> DataFrame:
    """Tasks created, finished and left per project and week of the standard range."""
    return W.created_vs_finished(read_task_tables(spark, location), RANGE_START, RANGE_END)


def person_totals(spark: SparkSession, location: str) -> DataFrame:
    """Status-line counters per person over all of the person's accounts."""
    return _person_totals(_lines(spark, location), read_task_tables(spark, location).users)


def delay_risk(spark: SparkSession, location: str) -> DataFrame:
    """The chance of finishing late for open tasks and held-out finished ones."""
    return _delay_risk(read_task_tables(spark, location), _periods())


def time_to_finish_curve(spark: SparkSession, location: str) -> DataFrame:
    """Share of each project's tasks still open so many days after creation."""
    return _time_to_finish_curve(T.counted_tasks(read_task_tables(spark, location), whole_rows=True), _periods())


def backlog_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Weeks until each project has finished its open tasks at the pace of the past weeks."""
    return _backlog_forecast(_counted(spark, location), _periods(), PACE_WEEKS)


def overdue_sketches(spark: SparkSession, location: str) -> DataFrame:
    """Store a summary of days overdue per project and answer the standard project sets from these."""
    path = work_dir(spark, "overdue-summaries")
    store_overdue_summaries(T.delayed_task_list(_counted(spark, location), _periods()), path)
    return overdue_quantiles(spark, path, PROJECT_SETS)


def overdue_aging_bands(spark: SparkSession, location: str) -> DataFrame:
    """Delayed tasks per project in bands of days overdue."""
    return A.overdue_aging_bands(read_task_tables(spark, location), _periods())


def lines_change_between_dates(spark: SparkSession, location: str) -> DataFrame:
    """How each line's counters differ between the comparison date and the report date."""
    tables = read_task_tables(spark, location)
    return A.lines_change_between_dates(tables, COMPARE_FROM, REPORT_DATE)


def status_lines_over_dates(spark: SparkSession, location: str) -> DataFrame:
    """Status lines for every report date of the standard range."""
    return A.status_lines_over_dates(read_task_tables(spark, location), RANGE_START, RANGE_END)


# --- change feed -----------------------------------------------------------


def task_log_dedup(spark: SparkSession, location: str) -> DataFrame:
    """The change feed with repeated deliveries removed."""
    return FD.task_log_dedup(read_task_tables(spark, location).task_log)


def task_latest_change(spark: SparkSession, location: str) -> DataFrame:
    """The most recent change of each task in the feed."""
    return FD.task_latest_change(read_task_tables(spark, location).task_log)


def task_snapshot_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Merge the feed into the task table, store the merged table and read it back."""
    tables = read_task_tables(spark, location)
    path = work_dir(spark, "merged-tasks")
    FD.write_task_table(FD.task_snapshot_upsert(tables.task_rows, tables.task_log), path)
    return spark.read.parquet(path)


def task_deletions(spark: SparkSession, location: str) -> DataFrame:
    """Tasks removed by the feed, with the time of removal."""
    tables = read_task_tables(spark, location)
    return FD.task_deletions(tables.task_rows, tables.task_log)


def task_history(spark: SparkSession, location: str) -> DataFrame:
    """Store every known state of each task with its span, and read it back."""
    tables = read_task_tables(spark, location)
    path = work_dir(spark, "task-history")
    FD.write_task_table(TL.task_history(tables.task_rows, tables.task_log), path)
    return spark.read.parquet(path)


def feed_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Changes before which another one must be missing from the feed."""
    tables = read_task_tables(spark, location)
    return TL.feed_gaps(tables.task_rows, tables.task_log)


def work_sessions(spark: SparkSession, location: str) -> DataFrame:
    """Bursts in which each owner's tasks change."""
    return _work_sessions(read_task_tables(spark, location).task_log, SESSION_GAP)


def stage_path_patterns(spark: SparkSession, location: str) -> DataFrame:
    """Sequences of stages that many tasks pass through."""
    return _stage_path_patterns(read_task_tables(spark, location), PATTERN_MIN_TASKS)


def days_to_done_by_stage(spark: SparkSession, location: str) -> DataFrame:
    """Expected days until a task in each open stage is done."""
    return _days_to_done_by_stage(read_task_tables(spark, location))


def flow_change_points(spark: SparkSession, location: str) -> DataFrame:
    """Periods of steady flow into each stage, and so the days on which it shifted."""
    return _flow_change_points(read_task_tables(spark, location).task_log, FLOW_START, FLOW_END, SHIFT_PENALTY)


def handover_rank(spark: SparkSession, location: str) -> DataFrame:
    """People by how much reassigned work ends up with them."""
    tables = read_task_tables(spark, location)
    return _handover_rank(tables.task_rows, tables.task_log)


def point_in_time_status_lines(spark: SparkSession, location: str) -> DataFrame:
    """Status lines as they stood at the end of the report date, rebuilt from the feed."""
    return _point_in_time(read_task_tables(spark, location), REPORT_DATE)


def feed_lateness_by_day(spark: SparkSession, location: str) -> DataFrame:
    """Per commit day, how many changes reached the feed late and the largest lag."""
    return FD.feed_lateness_by_day(read_task_tables(spark, location).task_log, LATE_AFTER)


# --- data quality ----------------------------------------------------------


def validate_task_tables(spark: SparkSession, location: str) -> DataFrame:
    """NULL and dangling counts of every reference between the tables."""
    return QA.validate_task_tables(read_task_tables(spark, location))


def duplicate_open_tasks(spark: SparkSession, location: str) -> DataFrame:
    """Open tasks entered more than once in a project, with the original of each."""
    return T.duplicate_open_tasks(T.counted_tasks(read_task_tables(spark, location), whole_rows=True))


def quarantine_dangling_tasks(spark: SparkSession, location: str) -> DataFrame:
    """Flag dangling tasks, store them as the quarantine table and read it back."""
    path = work_dir(spark, "quarantine")
    QA.write_quarantine(QA.quarantine_dangling_tasks(read_task_tables(spark, location)), path)
    return spark.read.parquet(path)


# --- publishing ------------------------------------------------------------


def export_json_pages(spark: SparkSession, location: str) -> DataFrame:
    """The export as JSON documents of one page each."""
    export = R.export_rows(read_task_tables(spark, location), _periods())
    return _export_json_pages(export, PAGE_SIZE)


def export_labels(spark: SparkSession, location: str) -> DataFrame:
    """Export totals under their report labels."""
    return R.export_labels(R.export_totals(read_task_tables(spark, location), _periods()))


def export_json_files(spark: SparkSession, location: str) -> DataFrame:
    """Write the export as JSON Lines files and read them back."""
    path = work_dir(spark, "export-json")
    _export_json_files(R.export_rows(read_task_tables(spark, location), _periods()), path)
    return read_export_json(spark, path)


def publish_views(spark: SparkSession, location: str) -> DataFrame:
    """Publish the overview and lines as session views and read the lines view."""
    V.publish_views(spark, location, REPORT_DATE)
    return V.published_lines(spark)


def publish_catalog_views(spark: SparkSession, location: str) -> DataFrame:
    """Publish both as permanent views of a new database; read the lines in another session."""
    database = f"taskpulse_{uuid.uuid4().hex}"
    V.register_tables(spark, location, database)
    V.publish_catalog_views(spark, database, REPORT_DATE)
    return V.published_lines(spark.newSession(), f"{database}.{V.LINES_VIEW}")


def pseudonymised_tables(spark: SparkSession, location: str) -> DataFrame:
    """Write copies of all tables without personal data under a new secret; read the lines of the copies."""
    output = work_dir(spark, "pseudonymised")
    write_pseudonymised_tables(read_task_tables(spark, location), output, secrets.token_hex())
    return _lines(spark, output)


def status_report_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """Store overview, lines and export for the report date; read the lines back."""
    return _snapshot(read_task_tables(spark, location), _periods(), work_dir(spark, "snapshot"))


# --- streaming -------------------------------------------------------------


def _feed(location: str) -> str:
    return table_path(location, "project_task_log")


def status_lines_stream(spark: SparkSession, location: str) -> DataFrame:
    """Keep the status lines current while reading the feed as a stream."""
    tables = read_task_tables(spark, location)
    state = work_dir(spark, "lines-stream")
    return ST.status_lines_stream(tables, _feed(location), state, _periods())


def status_overview_stream(spark: SparkSession, location: str) -> DataFrame:
    """Keep the overview current while reading the feed as a stream."""
    tables = read_task_tables(spark, location)
    return ST.status_overview_stream(tables, _feed(location), work_dir(spark, "overview-stream"))


def stage_changes_per_day(spark: SparkSession, location: str) -> DataFrame:
    """Daily stage moves per target stage, kept by a streaming aggregation."""
    return ST.stage_changes_per_day(spark, _feed(location), work_dir(spark, "stage-moves"))


def status_lines_merge(spark: SparkSession, location: str) -> DataFrame:
    """Keep stored lines current by adding what changed in the groups that each micro-batch touches."""
    tables = read_task_tables(spark, location)
    return ST.status_lines_merge(tables, _feed(location), work_dir(spark, "lines-merge"), _periods())
