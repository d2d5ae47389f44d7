"""The command-line entry and reading tables from the session catalog."""

from __future__ import annotations

import pytest

from taskpulse.__main__ import main
from taskpulse.functions.periods import ReportPeriods
from taskpulse.operators.quality import ReferenceCheckFailed, require_valid_references
from taskpulse.plans.reports import status_lines
from taskpulse.sources.tables import SourceSchemaError, TaskTables, read_task_tables
from tests.conftest import rows_of


def test_command_writes_the_report(spark, small_location, scratch_dir):
    out = f"{scratch_dir}/lines"
    main(["status_lines", "--location", small_location, "--as-of", "2024-12-04", "--output", out])
    expected = status_lines(read_task_tables(spark, small_location), ReportPeriods("2024-12-04"))
    assert rows_of(spark.read.parquet(out).select(*expected.columns)) == rows_of(expected)


def test_command_writes_json(spark, small_location, scratch_dir):
    out = f"{scratch_dir}/funnel"
    main(["stage_funnel", "--location", small_location, "--as-of", "2024-12-04", "--output", out, "--format", "json"])
    assert spark.read.json(out).count() > 0


def test_command_runs_the_daily_snapshot(spark, small_location, scratch_dir):
    base = f"{scratch_dir}/daily"
    for day in ("2024-12-03", "2024-12-04", "2024-12-04"):
        main(["status_report_snapshot", "--location", small_location, "--as-of", day, "--output", base])
    lines = spark.read.parquet(f"{base}/status_lines")
    assert {r[0].isoformat() for r in lines.select("report_date").distinct().collect()} == {
        "2024-12-03", "2024-12-04"
    }
    expected = status_lines(read_task_tables(spark, small_location), ReportPeriods("2024-12-04"))
    stored = lines.where("report_date = DATE'2024-12-04'").select(*expected.columns)
    assert rows_of(stored) == rows_of(expected)


def test_reference_check_before_the_report(spark, small_location, scratch_dir):
    report = require_valid_references(read_task_tables(spark, small_location), 0.5)
    assert len(report) == 8
    with pytest.raises(ReferenceCheckFailed, match="project_task"):
        main([
            "status_lines", "--location", small_location, "--as-of", "2024-12-04",
            "--output", f"{scratch_dir}/never", "--max-dangling-share", "0",
        ])


def test_tables_from_the_catalog(spark, small_location):
    files = read_task_tables(spark, small_location)
    for name in ("project_task", "project_task_type", "project_task_type_rel", "project_project"):
        files.table(name).createOrReplaceTempView(name)
    from_views = TaskTables.from_catalog(spark)
    p = ReportPeriods("2024-12-04")
    assert rows_of(status_lines(from_views, p)) == rows_of(status_lines(files, p))
    with pytest.raises(SourceSchemaError, match="res_partner"):
        TaskTables.from_catalog(spark).partners
