"""Run one report from the command line and store its result.

    spark-submit --py-files taskpulse.zip -m taskpulse status_lines \\
        --location s3://erp/tasks --as-of 2024-12-04 --output s3://reports/lines/2024-12-04

Reads the task tables under ``--location`` (one ``<table>.parquet`` each),
computes the report for the report date and writes it as Parquet (or JSON
Lines with ``--format json``) to ``--output``, which must not exist yet. The
daily ``status_report_snapshot`` instead keeps three tables under ``--output``
(overview, lines, export), partitioned by report date, and replaces only the
partitions of the date it runs for. The executors write the files; no report
rows pass through the driver.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from taskpulse.functions.periods import BOUNDS, MIDNIGHT, ReportPeriods
from taskpulse.operators.quality import require_valid_references, validate_task_tables
from taskpulse.plans import reports
from taskpulse.plans import totals
from taskpulse.plans.snapshot import status_report_snapshot
from taskpulse.sources.tables import TaskTables, read_task_tables

def _totals(key: str):
    return lambda t, p: totals.totals_by(reports.status_lines(t, p, with_id=False), key)


REPORTS = {
    "status_lines": lambda t, p: reports.status_lines(t, p),
    "status_overview": lambda t, p: reports.status_overview(t),
    "export_rows": lambda t, p: reports.export_rows(t, p),
    "owner_totals": _totals("user_id"),
    "project_totals": _totals("project_id"),
    "company_totals": _totals("company_id"),
    "stage_funnel": lambda t, p: totals.stage_funnel(t),
    "overdue_aging_bands": lambda t, p: totals.overdue_aging_bands(t, p),
    "validate_task_tables": lambda t, p: validate_task_tables(t),
}


# The daily snapshot writes its own date-partitioned tables under --output.
SNAPSHOT = "status_report_snapshot"


def build(tables: TaskTables, report: str, periods: ReportPeriods) -> DataFrame:
    return REPORTS[report](tables, periods)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="taskpulse", description=__doc__.splitlines()[0])
    parser.add_argument("report", choices=sorted([*REPORTS, SNAPSHOT]))
    parser.add_argument("--location", required=True, help="folder holding <table>.parquet files")
    parser.add_argument("--as-of", required=True, help="report date, YYYY-MM-DD")
    parser.add_argument("--output", required=True, help="folder to write the result to")
    parser.add_argument("--format", choices=["parquet", "json"], default="parquet")
    parser.add_argument("--bounds", choices=list(BOUNDS), default=MIDNIGHT)
    parser.add_argument(
        "--max-dangling-share",
        type=float,
        help="check every reference first and stop if more than this share of a "
        "reference's values point to missing rows",
    )
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"taskpulse {args.report}").getOrCreate()
    tables = read_task_tables(spark, args.location)
    if args.max_dangling_share is not None:
        require_valid_references(tables, args.max_dangling_share)
    periods = ReportPeriods(args.as_of, args.bounds)
    if args.report == SNAPSHOT:
        # Replaces only this date's partitions of the three stored tables.
        status_report_snapshot(tables, periods, args.output)
        return
    result = build(tables, args.report, periods)
    writer = result.write.mode("errorifexists")
    if args.format == "json":
        writer.option("ignoreNullFields", "false").json(args.output)
    else:
        writer.parquet(args.output)


if __name__ == "__main__":
    main()
