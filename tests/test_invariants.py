"""Properties the reports keep whatever the data, and a sweep of report dates."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from taskpulse.functions.periods import ReportPeriods
from taskpulse.operators import counters as C
from taskpulse.operators import feed
from taskpulse.operators.numbering import with_dense_ids
from taskpulse.operators.tasks import counted_tasks
from taskpulse.plans import reports as R
from taskpulse.plans import totals as A
from taskpulse.sources.tables import TaskTables, read_task_tables
from tests.conftest import assert_same, duck, rows_of


@pytest.fixture(scope="module")
def tables(spark, small_location):
    return read_task_tables(spark, small_location)


def test_line_invariants(tables):
    lines = R.status_lines(tables, ReportPeriods("2024-12-04")).collect()
    ids = sorted(r.id for r in lines)
    assert ids == list(range(1, len(lines) + 1))
    for r in lines:
        assert r.nbr_open_delay <= r.nbr_open
        assert r.nbr_open + r.nbr_done_month + r.nbr_done_lastwk > 0


def test_single_pass_equals_merged_counts(tables):
    p = ReportPeriods("2024-12-04")
    counted = counted_tasks(tables)
    stacked = C.stack_counters(
        [
            C.count_open(counted),
            C.count_delayed(counted, p),
            C.count_done_month(counted, p),
            C.count_done_last_week(counted, p),
        ]
    )
    merged = C.merge_counters(stacked).select(*C.GROUP_KEYS, *C.COUNTERS)
    single = R.status_lines(tables, p, with_id=False).select(*C.GROUP_KEYS, *C.COUNTERS)
    assert rows_of(merged) == rows_of(single)


def test_export_totals_match_named_lines(tables):
    p = ReportPeriods("2024-12-04")
    export = R.export_rows(tables, p).agg(*[F.sum(c) for c in ("Open", "Delay", "Finish-Month", "Finish-Week")])
    named = R.named_lines(R.status_lines(tables, p, with_id=False), tables).agg(
        *[F.sum(c) for c in C.COUNTERS]
    )
    assert tuple(export.first()) == tuple(named.first())


def test_repartitioned_input_changes_nothing(spark, tables):
    p = ReportPeriods("2024-12-04")
    spread = TaskTables.from_frames(
        {
            "project_task": tables.tasks.repartition(13, "user_id"),
            "project_task_type": tables.stages,
            "project_task_type_rel": tables.stage_links.repartition(3),
            "project_project": tables.projects,
        }
    )
    assert rows_of(R.status_lines(spread, p)) == rows_of(R.status_lines(tables, p))


def test_dense_ids_equal_a_global_row_number(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 37).alias("a"),
        F.when(F.col("id") % 11 == 0, None).otherwise(F.col("id") % 101).alias("b"),
        F.col("id").alias("c"),
    )
    order = [F.asc_nulls_last("a"), F.asc_nulls_last("b"), F.asc("c")]
    dense = with_dense_ids(df, order, partitions=7)
    window = df.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("id"), *df.columns)
    assert rows_of(dense) == rows_of(window)


def test_dense_ids_on_empty_input(spark):
    empty = spark.range(0).select(F.col("id").alias("a"))
    assert with_dense_ids(empty, [F.asc("a")]).count() == 0


# Report dates on a Monday, a Sunday, month ends, 29 February and 1 January.
SWEEP = ["2024-11-25", "2024-12-01", "2024-09-30", "2024-10-31", "2024-02-29", "2024-01-01", "2024-03-01"]


@pytest.mark.parametrize("as_of", SWEEP)
def test_calendar_sweep(spark, small_location, tables, as_of):
    lines = R.status_lines(tables, ReportPeriods(as_of))
    assert_same(lines, duck(small_location), R.STATUS_LINES_SQL.format(as_of=as_of))


def test_other_session_time_zone(spark, small_location):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        tables = read_task_tables(spark, small_location)
        lines = R.status_lines(tables, ReportPeriods("2024-11-04"))
        assert_same(lines, duck(small_location), R.STATUS_LINES_SQL.format(as_of="2024-11-04"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_period_bounds_are_fixed_timestamps(spark):
    p = ReportPeriods(dt.date(2024, 2, 8))
    row = spark.range(1).select(
        p.in_month(F.lit(dt.datetime(2024, 2, 29, 0, 0)).cast("timestamp_ntz")).alias("a"),
        p.in_month(F.lit(dt.datetime(2024, 2, 29, 0, 0, 1)).cast("timestamp_ntz")).alias("b"),
        p.in_last_week(F.lit(dt.datetime(2024, 1, 29)).cast("timestamp_ntz")).alias("c"),
        p.in_last_week(F.lit(dt.datetime(2024, 2, 4, 9)).cast("timestamp_ntz")).alias("d"),
        p.in_last_week(F.lit(None).cast("timestamp_ntz")).alias("e"),
        p.in_month(F.lit(None).cast("timestamp_ntz")).alias("f"),
    ).first()
    assert tuple(row) == (True, False, True, False, False, True)


def test_feed_merge_paths_agree(tables, monkeypatch):
    split = rows_of(feed.task_snapshot_upsert(tables.task_rows, tables.task_log))
    past = rows_of(feed.tasks_as_of(tables.task_rows, tables.task_log, "2024-11-15"))
    monkeypatch.setattr(feed, "TOUCHED_BROADCAST_ROWS", 0)
    assert rows_of(feed.task_snapshot_upsert(tables.task_rows, tables.task_log)) == split
    assert rows_of(feed.tasks_as_of(tables.task_rows, tables.task_log, "2024-11-15")) == past


@pytest.mark.parametrize("bounds", ["midnight", "calendar"])
def test_over_dates_equal_one_report_per_date(tables, bounds):
    start, days = dt.date(2024, 11, 27), 9
    ranged = A.status_lines_over_dates(tables, start, start + dt.timedelta(days=days - 1), bounds=bounds)
    expected = collections.Counter()
    for i in range(days):
        day = start + dt.timedelta(days=i)
        lines = R.status_lines(tables, ReportPeriods(day, bounds), with_id=False)
        for r in lines.select(*C.GROUP_KEYS, *C.COUNTERS).collect():
            expected[(day, *r)] += 1
    assert rows_of(ranged) == expected
