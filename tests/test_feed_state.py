"""Stored reports when changes come late, everything is removed or the report date moves.

The change rows are made up here.
"""

from __future__ import annotations

import pytest

from taskpulse.functions.periods import ReportPeriods
from taskpulse.operators.feed import merged_tables, stage_stays
from taskpulse.plans.reports import status_lines
from taskpulse.plans.snapshot import status_report_snapshot
from taskpulse.sources.tables import TaskTables, read_task_tables
from taskpulse.streaming import feed
from tests.conftest import rows_of


@pytest.fixture
def feed_files(spark, small_location, scratch_dir):
    """The feed as four files, the newest changes in the first."""
    log = spark.read.parquet(f"{small_location}/project_task_log.parquet")
    path = f"{scratch_dir}/feed"
    bounds = log.selectExpr("percentile(change_id, array(0.25, 0.5, 0.75))").first()[0]
    for low, high in reversed(list(zip([0, *bounds], [*bounds, 1e18]))):
        log.where((log.change_id >= low) & (log.change_id < high)).coalesce(1).write.mode("append").parquet(path)
    return path


def test_stage_changes_count_in_any_order(spark, small_location, scratch_dir, feed_files):
    whole = feed.stage_changes_per_day(spark, f"{small_location}/project_task_log.parquet", f"{scratch_dir}/a")
    parts = feed.stage_changes_per_day(spark, feed_files, f"{scratch_dir}/b", max_files_per_trigger=1)
    assert rows_of(parts) == rows_of(whole) and parts.count() > 0


def test_lines_follow_a_new_report_date(spark, small_location, scratch_dir, feed_files):
    tables, state = read_task_tables(spark, small_location), f"{scratch_dir}/state"
    for date in ("2024-11-27", "2024-12-04"):
        periods = ReportPeriods(date)
        expected = rows_of(status_lines(merged_tables(tables), periods, with_id=False))
        assert rows_of(feed.status_lines_stream(tables, feed_files, state, periods).drop("id")) == expected
        merged = feed.status_lines_merge(tables, feed_files, f"{state}-merge", periods)
        assert rows_of(merged.select("user_id", "project_id", *feed.COUNTERS, "company_id")) == expected


def test_reports_without_rows_replace_earlier_ones(spark, small_location, scratch_dir):
    tables = read_task_tables(spark, small_location)
    empty = TaskTables(lambda name: tables.raw(name).limit(0) if name == "project_task" else tables.raw(name))
    periods = ReportPeriods("2024-12-04")
    assert status_report_snapshot(tables, periods, f"{scratch_dir}/daily").count() > 0
    assert status_report_snapshot(empty, periods, f"{scratch_dir}/daily").count() == 0


def test_a_removed_task_starts_afresh(spark):
    log = spark.sql(
        """SELECT id AS change_id, 1L AS task_id, op, at AS write_date, stage AS stage_id, 5L AS project_id,
                  CASE WHEN op <> 'unlink' THEN at END AS date_last_stage_update
           FROM VALUES (1L, 'create', TIMESTAMP_NTZ '2024-10-01', 3L), (2L, 'write', TIMESTAMP_NTZ '2024-10-03', 7L),
                       (3L, 'unlink', TIMESTAMP_NTZ '2024-10-04', NULL), (4L, 'create', TIMESTAMP_NTZ '2024-10-09', 3L)
                AS t(id, op, at, stage)"""
    )
    assert [(r.stage_id, r.next_stage_id) for r in stage_stays(log).collect()] == [(3, 7)]
