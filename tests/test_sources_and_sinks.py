"""Reading with declared types, and writing views, JSON and snapshots."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from taskpulse.functions.periods import ReportPeriods
from taskpulse.operators.quality import quarantine_dangling_tasks, write_quarantine
from taskpulse.plans import reports as R
from taskpulse.plans.export import export_json_files, export_json_pages, read_export_json
from taskpulse.plans.snapshot import status_report_snapshot
from taskpulse.plans.views import VIEW_TABLES, publish_catalog_views, publish_views, register_tables
from taskpulse.sources.tables import SourceSchemaError, TaskTables, read_table, read_task_tables
from tests.conftest import rows_of

AS_OF = "2024-12-04"


@pytest.fixture(scope="module")
def tables(spark, small_location):
    return read_task_tables(spark, small_location)


def test_missing_table_is_named(spark, scratch_dir):
    with pytest.raises(SourceSchemaError, match="project_task_type"):
        read_table(spark, scratch_dir, "project_task_type")


def test_missing_column_is_named(spark):
    stages = spark.createDataFrame([(1, "New")], "id bigint, name string")
    tables = TaskTables.from_frames({"project_task_type": stages})
    with pytest.raises(SourceSchemaError, match="sequence"):
        tables.stages


def test_uncastable_column_is_named(spark):
    stages = spark.createDataFrame([(1, "New", "first")], "id bigint, name string, sequence string")
    with pytest.raises(SourceSchemaError, match="sequence"):
        TaskTables.from_frames({"project_task_type": stages}).stages


def test_narrow_columns_widen_and_extras_are_ignored(spark):
    stages = spark.createDataFrame(
        [(1, "New", 3, "x")], "id int, name string, sequence smallint, colour string"
    )
    typed = TaskTables.from_frames({"project_task_type": stages}).stages
    assert typed.dtypes == [("id", "bigint"), ("name", "string"), ("sequence", "int")]


def _same_but_for_ids(view, report) -> None:
    assert rows_of(view.drop("id")) == rows_of(report.drop("id"))
    assert sorted(r.id for r in view.select("id").collect()) == list(range(1, report.count() + 1))


def test_views_show_tasks_added_after_publishing(spark, tables, scratch_dir):
    for name in VIEW_TABLES:
        tables.raw(name).write.parquet(f"{scratch_dir}/{name}.parquet")
    stored = read_task_tables(spark, scratch_dir)
    for _ in range(2):
        publish_views(spark, scratch_dir, AS_OF)
        _same_but_for_ids(spark.table("status_lines"), R.status_lines(stored, ReportPeriods(AS_OF)))
        _same_but_for_ids(spark.table("status_overview"), R.status_overview(stored))
    before = spark.table("status_lines").agg({"nbr_open": "sum"}).first()[0]
    tables.raw("project_task").write.mode("append").parquet(f"{scratch_dir}/project_task.parquet")
    assert spark.table("status_lines").agg({"nbr_open": "sum"}).first()[0] == 2 * before


def test_catalog_views_serve_other_sessions(spark, tables, small_location):
    register_tables(spark, small_location, "reports_test")
    for _ in range(2):
        publish_catalog_views(spark, "reports_test", AS_OF)
    other = spark.newSession()
    _same_but_for_ids(other.table("reports_test.status_lines"), R.status_lines(tables, ReportPeriods(AS_OF)))
    _same_but_for_ids(other.table("reports_test.status_overview"), R.status_overview(tables))
    publish_catalog_views(spark, "reports_test")
    assert other.table("reports_test.status_lines").count() > 0


def test_json_files_round_trip(spark, scratch_dir):
    # Made-up export rows: a NULL name, non-ASCII names and a quote.
    export = spark.createDataFrame(
        [(1, None, "Café 東京", 1, 0, 2, 0), (2, 'Zoë "Z"', None, 0, 0, 0, 5)],
        "id bigint, User string, Project string, Open bigint, Delay bigint, "
        "`Finish-Month` bigint, `Finish-Week` bigint",
    )
    path = f"{scratch_dir}/export"
    export_json_files(export, path)
    assert rows_of(read_export_json(spark, path)) == rows_of(export)
    docs = export_json_pages(export, 1).orderBy("page").collect()
    first = json.loads(docs[0].document)["result"][0]
    assert first == {
        "id": 1, "User": None, "Project": "Café 東京", "Open": 1, "Delay": 0,
        "Finish-Month": 2, "Finish-Week": 0,
    }


def test_json_pages_hold_each_row_once(spark, tables):
    export = R.export_rows(tables, ReportPeriods(AS_OF))
    n = export.count()
    pages = export_json_pages(export, 7).collect()
    assert len(pages) == max(1, -(-n // 7))
    ids = sorted(row["id"] for p in pages for row in json.loads(p.document)["result"])
    assert ids == list(range(1, n + 1))


def test_snapshot_rerun_replaces_only_its_date(spark, tables, scratch_dir):
    # Each result reads the stored files, so it is collected before the next run.
    first = rows_of(status_report_snapshot(tables, ReportPeriods("2024-12-03"), scratch_dir))
    second = rows_of(status_report_snapshot(tables, ReportPeriods(AS_OF), scratch_dir))
    again = rows_of(status_report_snapshot(tables, ReportPeriods(AS_OF), scratch_dir))
    assert second == again
    stored = spark.read.parquet(f"{scratch_dir}/status_lines")
    days = {r[0] for r in stored.select("report_date").distinct().collect()}
    assert days == {dt.date(2024, 12, 3), dt.date(2024, 12, 4)}
    kept = stored.where(F.col("report_date") == "2024-12-03")
    assert kept.count() == sum(first.values())
    for table in ("status_overview", "export_rows"):
        assert spark.read.parquet(f"{scratch_dir}/{table}").select("report_date").distinct().count() == 2


def test_quarantine_table(spark, odd_location, scratch_dir):
    tables = read_task_tables(spark, odd_location)
    flagged = quarantine_dangling_tasks(tables)
    path = f"{scratch_dir}/quarantine"
    write_quarantine(flagged, path)
    stored = spark.read.parquet(path)
    assert rows_of(stored) == rows_of(flagged)
    assert stored.where(~(F.col("bad_stage") | F.col("bad_user") | F.col("bad_project") | F.col("bad_company"))).count() == 0


def test_json_files_round_trip_with_no_rows(spark, tables, scratch_dir):
    export = R.export_rows(tables, ReportPeriods(AS_OF)).where(F.lit(False))
    path = f"{scratch_dir}/empty-export"
    export_json_files(export, path)
    back = read_export_json(spark, path)
    assert back.count() == 0
    assert back.columns == export.columns
