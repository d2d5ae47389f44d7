"""Every catalogue job against an SQL statement of its result, run in DuckDB.

The statements are written separately from the Spark plans (the status
counters, for example, are counted one measure at a time and then summed)
and read the same Parquet tables. Both the small scale and the table set with
nulls, repeated rows and repeated keys are checked.
"""

from __future__ import annotations

import math

import pytest

from taskpulse import catalog
from taskpulse.operators import counters, feed, quality, stages, tasks, timeline
from taskpulse.plans import export, flow, history, people, reports, search, totals
from taskpulse.sources.tables import SCAN_SOURCES_SQL, read_task_tables
from tests.conftest import assert_same, duck

CASES = {
    "scan_sources": SCAN_SOURCES_SQL,
    "stage_project_links": stages.STAGE_PROJECT_LINKS_SQL,
    "closing_stage_links": stages.CLOSING_STAGE_LINKS_SQL,
    "closed_stages": stages.CLOSED_STAGES_SQL,
    "stage_closure_flags": stages.STAGE_CLOSURE_FLAGS_SQL,
    "stage_rank": stages.STAGE_RANK_SQL,
    "active_tasks": tasks.ACTIVE_TASKS_SQL,
    "staged_tasks": tasks.STAGED_TASKS_SQL,
    "open_tasks": tasks.OPEN_TASKS_SQL,
    "closed_tasks": tasks.CLOSED_TASKS_SQL,
    "past_deadline": tasks.PAST_DEADLINE_SQL,
    "changed_this_month": tasks.CHANGED_THIS_MONTH_SQL,
    "changed_last_week": tasks.CHANGED_LAST_WEEK_SQL,
    "fill_defaults": tasks.FILL_DEFAULTS_SQL,
    "month_bounds": tasks.MONTH_BOUNDS_SQL,
    "last_week_bounds": tasks.LAST_WEEK_BOUNDS_SQL,
    "owner_logins": tasks.OWNER_LOGINS_SQL,
    "delayed_task_list": tasks.DELAYED_TASK_LIST_SQL,
    "finished_task_list": tasks.FINISHED_TASK_LIST_SQL,
    "stale_open_tasks": tasks.STALE_OPEN_TASKS_SQL,
    "count_open": counters.COUNT_OPEN_SQL,
    "count_delayed": counters.COUNT_DELAYED_SQL,
    "count_done_month": counters.COUNT_DONE_MONTH_SQL,
    "count_done_last_week": counters.COUNT_DONE_LAST_WEEK_SQL,
    "stack_counters": counters.STACK_COUNTERS_SQL,
    "merge_counters": counters.MERGE_COUNTERS_SQL,
    "status_lines": reports.STATUS_LINES_SQL,
    "status_lines_calendar": reports.STATUS_LINES_CALENDAR_SQL,
    "row_ids": reports.STATUS_LINES_SQL,
    "status_overview": reports.STATUS_OVERVIEW_SQL,
    "stage_owners": reports.STAGE_OWNERS_SQL,
    "distinct_owner_stages": reports.DISTINCT_OWNER_STAGES_SQL,
    "workflow_order": reports.WORKFLOW_ORDER_SQL,
    "owner_drilldown": search.OWNER_DRILLDOWN_SQL,
    "export_totals": reports.EXPORT_TOTALS_SQL,
    "export_rows": reports.EXPORT_ROWS_SQL,
    "owner_names": reports.OWNER_NAMES_SQL,
    "project_names": reports.PROJECT_NAMES_SQL,
    "my_tasks": search.MY_TASKS_SQL,
    "unassigned": search.UNASSIGNED_SQL,
    "search_text": search.SEARCH_TEXT_SQL,
    "search_keys": search.SEARCH_KEYS_SQL,
    "display_columns": search.DISPLAY_COLUMNS_SQL,
    "owner_search_lines": search.OWNER_SEARCH_LINES_SQL,
    "owner_totals": totals.TOTALS_BY_KEY_SQL.replace("{key}", "user_id"),
    "project_totals": totals.TOTALS_BY_KEY_SQL.replace("{key}", "project_id"),
    "company_totals": totals.TOTALS_BY_KEY_SQL.replace("{key}", "company_id"),
    "owners_by_stage": totals.OWNERS_BY_STAGE_SQL,
    "stage_owner_task_counts": totals.STAGE_OWNER_TASK_COUNTS_SQL,
    "top_owners_by_open": totals.TOP_OWNERS_BY_OPEN_SQL,
    "stage_funnel": totals.STAGE_FUNNEL_SQL,
    "unassigned_open_by_project": totals.UNASSIGNED_OPEN_BY_PROJECT_SQL,
    "overdue_aging_bands": totals.OVERDUE_AGING_BANDS_SQL,
    "reopened_tasks": totals.REOPENED_TASKS_SQL,
    "deadline_slippage": totals.DEADLINE_SLIPPAGE_SQL,
    "lines_change_between_dates": totals.LINES_CHANGE_BETWEEN_DATES_SQL,
    "status_lines_over_dates": totals.STATUS_LINES_OVER_DATES_SQL,
    "task_log_dedup": feed.TASK_LOG_DEDUP_SQL,
    "task_latest_change": feed.TASK_LATEST_CHANGE_SQL,
    "task_snapshot_upsert": feed.TASK_SNAPSHOT_UPSERT_SQL,
    "task_deletions": feed.TASK_DELETIONS_SQL,
    "point_in_time_status_lines": history.POINT_IN_TIME_STATUS_LINES_SQL,
    "feed_lateness_by_day": feed.FEED_LATENESS_BY_DAY_SQL,
    "validate_task_tables": quality.VALIDATE_TASK_TABLES_SQL,
    "quarantine_dangling_tasks": quality.QUARANTINE_DANGLING_TASKS_SQL,
    "export_json_pages": export.EXPORT_JSON_PAGES_SQL,
    "export_json_files": reports.EXPORT_ROWS_SQL,
    "export_labels": reports.EXPORT_LABELS_SQL,
    "task_history": timeline.TASK_HISTORY_SQL,
    "feed_gaps": timeline.FEED_GAPS_SQL,
    "cumulative_flow": flow.CUMULATIVE_FLOW_SQL,
    "created_vs_finished": flow.CREATED_VS_FINISHED_SQL,
    "duplicate_open_tasks": tasks.DUPLICATE_OPEN_TASKS_SQL,
    "my_or_unassigned": search.MY_OR_UNASSIGNED_SQL,
    "overview_columns": search.OVERVIEW_COLUMNS_SQL,
    "status_report_snapshot": reports.STATUS_REPORT_SNAPSHOT_SQL,
    "status_lines_stream": history.MERGED_STATUS_LINES_SQL,
    "status_overview_stream": history.MERGED_STATUS_OVERVIEW_SQL,
    "stage_changes_per_day": feed.STAGE_CHANGES_PER_DAY_SQL,
    "status_lines_merge": history.MERGED_STATUS_COUNTERS_SQL,
}


def test_owner_week_trend(spark, small_location):
    params = {**catalog.SQL_PARAMS, "start": catalog.SQL_PARAMS["trend_start"], "end": catalog.SQL_PARAMS["as_of"]}
    assert_same(
        catalog.owner_week_trend(spark, small_location),
        duck(small_location),
        flow.OWNER_WEEK_TREND_SQL.format(**params),
    )


@pytest.mark.parametrize("which", ["small", "odd"])
def test_person_totals(spark, small_location, odd_location, which):
    loc = small_location if which == "small" else odd_location
    got = [tuple(r) for r in catalog.person_totals(spark, loc).collect()]
    stated = duck(loc).execute(people.PERSON_TOTALS_SQL.format(**catalog.SQL_PARAMS)).fetchall()
    assert sorted(got, key=str) == sorted(stated, key=str)


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_scale(spark, small_location, name):
    job = getattr(catalog, name)
    assert_same(job(spark, small_location), duck(small_location), CASES[name].format(**catalog.SQL_PARAMS))


@pytest.mark.parametrize(
    "name",
    [
        "status_lines",
        "status_overview",
        "export_rows",
        "export_totals",
        "merge_counters",
        "task_snapshot_upsert",
        "task_deletions",
        "task_latest_change",
        "point_in_time_status_lines",
        "validate_task_tables",
        "quarantine_dangling_tasks",
        "status_lines_stream",
        "stage_changes_per_day",
        "feed_lateness_by_day",
        "status_lines_over_dates",
        "lines_change_between_dates",
        "search_text",
        "stage_owner_task_counts",
        "export_json_pages",
        "reopened_tasks",
        "deadline_slippage",
        "task_history",
        "feed_gaps",
        "cumulative_flow",
        "duplicate_open_tasks",
    ],
)
def test_odd_tables(spark, odd_location, name):
    job = getattr(catalog, name)
    assert_same(job(spark, odd_location), duck(odd_location), CASES[name].format(**catalog.SQL_PARAMS))


def test_scan_sources_counts(spark, small_location):
    got = {r.table: r.row_count for r in catalog.scan_sources(spark, small_location).collect()}
    con = duck(small_location)
    for table, n in got.items():
        assert con.execute(f"SELECT count(*) FROM {table}").fetchone()[0] == n
    assert len(got) == 7


def test_approximate_owners_within_error(spark, small_location):
    got = {r.stage_id: r.approx_owners for r in catalog.approx_owners_per_stage(spark, small_location).collect()}
    exact = {r[0]: r[2] for r in duck(small_location).execute(totals.APPROX_OWNERS_EXACT_SQL).fetchall()}
    assert set(got) == set(exact)
    for stage, n in exact.items():
        assert abs(got[stage] - n) <= 0.05 * n


def test_overdue_quantiles_within_rank_error(spark, small_location):
    got = catalog.approx_overdue_quantiles(spark, small_location).collect()
    delayed = tasks.DELAYED_TASK_LIST_SQL.format(**catalog.SQL_PARAMS)
    days: dict = {}
    for project, overdue in duck(small_location).execute(
        f"SELECT project_id, days_overdue FROM ({delayed})"
    ).fetchall():
        days.setdefault(project, []).append(overdue)
    assert {r.project_id for r in got} == set(days)
    for r in got:
        values = sorted(days[r.project_id])
        n = len(values)
        assert r.delayed == n
        for q, v in ((0.5, r.p50_days), (0.9, r.p90_days)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(rank - target) <= 0.01 * n for rank in ranks)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_stage_stays_pair_consecutive_moves(spark, small_location, odd_location, which):
    loc = small_location if which == "small" else odd_location
    stays = feed.stage_stays(read_task_tables(spark, loc).task_log)
    assert_same(stays, duck(loc), feed.STAGE_STAYS_SQL)


def test_stage_dwell_times_against_exact_figures(spark, small_location):
    got = {r.stage_id: r for r in catalog.stage_dwell_times(spark, small_location).collect()}
    con = duck(small_location)
    per_stage: dict = {}
    for stage, stay_us in con.execute(f"SELECT stage_id, stay_us FROM ({feed.STAGE_STAYS_SQL})").fetchall():
        per_stage.setdefault(stage, []).append(stay_us / 86_400_000_000)
    assert set(got) == set(per_stage)
    for stage, values in per_stage.items():
        values.sort()
        r = got[stage]
        assert r.stays == len(values)
        assert math.isclose(r.avg_days, sum(values) / len(values), rel_tol=1e-9)
        for q, v in ((0.5, r.p50_days), (0.9, r.p90_days)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, x in enumerate(values) if math.isclose(x, v, rel_tol=1e-12)]
            assert any(abs(rank - target) <= 0.01 * len(values) for rank in ranks)
