"""Plan shape: one scan of the tasks, no Python in the plan, filters at the scan."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from taskpulse import catalog
from taskpulse.functions.periods import ReportPeriods
from taskpulse.plans import reports as R
from taskpulse.plans import search as Q
from taskpulse.plans import totals as A
from taskpulse.sources.tables import read_task_tables


@pytest.fixture(scope="module")
def tables(spark, small_location):
    return read_task_tables(spark, small_location)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_scan_tasks_once(tables):
    plan = plan_of(R.status_lines(tables, ReportPeriods("2024-12-04"), with_id=False))
    assert plan.count("project_task.parquet") == 1
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize(
    "build",
    [
        lambda t: R.status_lines(t, ReportPeriods("2024-12-04"), with_id=False),
        lambda t: R.status_overview(t, with_id=False),
        lambda t: R.export_totals(t, ReportPeriods("2024-12-04")),
        lambda t: A.status_lines_over_dates(t, "2024-11-25", "2024-12-08"),
        lambda t: A.lines_change_between_dates(t, "2024-11-27", "2024-12-04"),
    ],
)
def test_no_python_in_plans(tables, build):
    plan = plan_of(build(tables))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_owner_filter_reaches_the_scan(tables):
    lines = R.status_lines(tables, ReportPeriods("2024-12-04"), with_id=False)
    plan = plan_of(lines.where(F.col("user_id") == 2))
    scan = [line for line in plan.splitlines() if "project_task.parquet" in line][0]
    assert "EqualTo(user_id,2)" in scan.split("PushedFilters")[1]


def test_search_filters_reach_the_scan(tables):
    plan = plan_of(Q.my_tasks(R.stage_owners(tables), 2))
    scan = [line for line in plan.splitlines() if "project_task.parquet" in line][0]
    assert "EqualTo(user_id,2)" in scan.split("PushedFilters")[1]


def test_task_scan_reads_only_needed_columns(tables):
    plan = plan_of(R.status_lines(tables, ReportPeriods("2024-12-04"), with_id=False))
    scan = [line for line in plan.splitlines() if "project_task.parquet" in line][0]
    assert "name" not in scan.split("ReadSchema")[1]
    assert "create_date" not in scan


def test_export_sums_numbers_only(tables):
    plan = plan_of(R.export_totals(tables, ReportPeriods("2024-12-04")))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_published_views_scan_tasks_once(spark, small_location):
    catalog.publish_views(spark, small_location)
    for view in ("status_lines", "status_overview"):
        rows = spark.table(view)
        rows.collect()
        final = plan_of(rows).split("== Initial Plan ==")[0]
        assert final.count("project_task.parquet") == 1


def test_delay_risk_scans_tasks_once(spark, small_location):
    """Everything after the first scan reads the stored selection."""
    files = catalog.delay_risk(spark, small_location).inputFiles()
    assert files and all("dated-tasks" in f for f in files)


def test_numbered_reports_leave_no_files(small_location, scratch_dir):
    script = (
        "import sys; from taskpulse import catalog; from taskpulse.session import build_session;"
        "from pathlib import Path;"
        f"spark = build_session(master='local[2]', extra={{'spark.checkpoint.dir': '{scratch_dir}'}});"
        "rows = catalog.row_ids(spark, sys.argv[1]); assert rows.count() > 0;"
        f"assert [*Path('{scratch_dir}').rglob('*.parquet')]"
    )
    subprocess.run([sys.executable, "-c", script, small_location], check=True, capture_output=True)
    assert not [p for p in Path(scratch_dir).rglob("*") if p.is_file()]
