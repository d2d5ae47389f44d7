"""The daily status snapshot: overview, lines and export stored per report date.

Each table is partitioned by ``report_date``, and rerunning a date replaces only
that date's folder, also when the new report is empty. A run that fails while
it writes can leave the date without rows until it is rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskpulse.functions.periods import ReportPeriods
from taskpulse.operators.stages import DEFAULT_RULE, ClosingRule
from taskpulse.operators.numbering import with_dense_ids
from taskpulse.plans.reports import (
    LINE_COLUMNS,
    export_of_totals,
    line_order,
    status_lines,
    status_overview,
    totals_of_lines,
)
from taskpulse.sources.tables import TaskTables

SNAPSHOT_TABLES = ("status_overview", "status_lines", "export_rows")


def _write_partition(df: DataFrame, periods: ReportPeriods, path: str) -> None:
    """Replace the date's folder; a report without rows leaves one that holds only the schema."""
    df.write.mode("overwrite").parquet(f"{path}/report_date={periods.as_of.isoformat()}")


def status_report_snapshot(
    tables: TaskTables,
    periods: ReportPeriods,
    location: str,
    rule: ClosingRule = DEFAULT_RULE,
) -> DataFrame:
    """Store the three reports for the report date under ``location``.

    Returns the stored lines of that date, read back from the lines table.
    """
    if periods.as_of is None:
        raise ValueError("a snapshot needs an explicit report date")
    base = location.rstrip("/")
    # The counters are computed once and saved; lines and export both use them.
    counters = status_lines(tables, periods, rule, with_id=False).checkpoint(eager=True)
    reports = {
        "status_overview": status_overview(tables),
        "status_lines": with_dense_ids(counters, line_order()).select(*LINE_COLUMNS),
        "export_rows": export_of_totals(totals_of_lines(counters, tables)),
    }
    for name, df in reports.items():
        _write_partition(df, periods, f"{base}/{name}")
    spark = tables.tasks.sparkSession
    stored = spark.read.parquet(f"{base}/status_lines")
    return stored.where(F.col("report_date") == periods.day).select(
        "report_date", *reports["status_lines"].columns
    )
