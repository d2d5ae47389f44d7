"""Streaming upkeep: split feeds, stops, restarts and replayed micro-batches.

The change feed is cut into files in arrival order. A stream reads the first
files, stops, and resumes when more arrive; a replayed batch is simulated by
removing the stream's commit record of its last batch, which makes Spark run
that batch again. Whatever happens, the final result must equal the batch
computation over the whole feed.
"""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from taskpulse.functions.periods import ReportPeriods
from taskpulse.operators.counters import COUNTERS, GROUP_KEYS
from taskpulse.operators.feed import STAGE_CHANGES_PER_DAY_SQL, task_snapshot_upsert
from taskpulse.operators.tasks import counted_tasks, open_tasks
from taskpulse.plans import history
from taskpulse.plans.reports import status_lines, status_overview
from taskpulse.sources.tables import DECLARED_COLUMNS, read_task_tables
from taskpulse.streaming import feed as ST
from tests.conftest import assert_same, duck, rows_of

AS_OF = "2024-12-04"


@pytest.fixture(scope="module")
def tables(spark, small_location):
    return read_task_tables(spark, small_location)


def split_feed(con, folder: str, parts: int) -> list[str]:
    """Write the feed as ``parts`` Parquet files in arrival (row) order."""
    os.makedirs(folder, exist_ok=True)
    n = con.execute("SELECT count(*) FROM project_task_log").fetchone()[0]
    size = -(-n // parts)
    paths = []
    for i in range(parts):
        path = f"{folder}/part-{i}.parquet"
        con.execute(
            f"COPY (SELECT * FROM project_task_log LIMIT {size} OFFSET {i * size}) TO '{path}' "
            "(FORMAT parquet)"
        )
        paths.append(path)
    return paths


def replay_last_batch(state_dir: str) -> None:
    """Forget the commit of the last batch, as if the job stopped before committing."""
    commits = sorted(
        glob.glob(f"{state_dir}/**/checkpoint/commits/[0-9]*", recursive=True), key=lambda p: int(os.path.basename(p))
    )
    last = commits[-1]
    os.remove(last)
    checksum = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def test_lines_stream_survives_restart_and_replay(spark, tables, small_location, scratch_dir):
    con = duck(small_location)
    parts = split_feed(con, f"{scratch_dir}/staging", 3)
    feed_dir = f"{scratch_dir}/feed"
    os.makedirs(feed_dir)
    state = f"{scratch_dir}/state"
    periods = ReportPeriods(AS_OF)

    os.rename(parts[0], f"{feed_dir}/part-0.parquet")
    os.rename(parts[1], f"{feed_dir}/part-1.parquet")
    ST.status_lines_stream(tables, feed_dir, state, periods, max_files_per_trigger=1)

    os.rename(parts[2], f"{feed_dir}/part-2.parquet")
    ST.status_lines_stream(tables, feed_dir, state, periods, max_files_per_trigger=1)
    replay_last_batch(state)
    final = ST.status_lines_stream(tables, feed_dir, state, periods, max_files_per_trigger=1)

    assert_same(final, con, history.MERGED_STATUS_LINES_SQL.format(as_of=AS_OF))
    batch = status_lines(tables.with_tasks(task_snapshot_upsert(tables.task_rows, tables.task_log)), periods)
    assert rows_of(final) == rows_of(batch)


def test_overview_stream_matches_batch(spark, tables, small_location, scratch_dir):
    con = duck(small_location)
    feed_dir = f"{scratch_dir}/feed"
    split_feed(con, feed_dir, 4)
    final = ST.status_overview_stream(tables, feed_dir, f"{scratch_dir}/state", max_files_per_trigger=2)
    merged = tables.with_tasks(task_snapshot_upsert(tables.task_rows, tables.task_log))
    assert rows_of(final) == rows_of(status_overview(merged))


def test_stage_moves_restart_counts_once(spark, small_location, scratch_dir):
    con = duck(small_location)
    parts = split_feed(con, f"{scratch_dir}/staging", 2)
    feed_dir = f"{scratch_dir}/feed"
    os.makedirs(feed_dir)
    state = f"{scratch_dir}/state"
    os.rename(parts[0], f"{feed_dir}/part-0.parquet")
    ST.stage_changes_per_day(spark, feed_dir, state)
    os.rename(parts[1], f"{feed_dir}/part-1.parquet")
    ST.stage_changes_per_day(spark, feed_dir, state)
    replay_last_batch(state)
    final = ST.stage_changes_per_day(spark, feed_dir, state)
    assert_same(final, con, STAGE_CHANGES_PER_DAY_SQL)


def test_lines_merge_converges(spark, tables, small_location, scratch_dir):
    con = duck(small_location)
    parts = split_feed(con, f"{scratch_dir}/staging", 3)
    feed_dir = f"{scratch_dir}/feed"
    os.makedirs(feed_dir)
    state = f"{scratch_dir}/state"
    periods = ReportPeriods(AS_OF)
    os.rename(parts[0], f"{feed_dir}/part-0.parquet")
    ST.status_lines_merge(tables, feed_dir, state, periods)
    for i in (1, 2):
        os.rename(parts[i], f"{feed_dir}/part-{i}.parquet")
    ST.status_lines_merge(tables, feed_dir, state, periods, max_files_per_trigger=1)
    replay_last_batch(state)
    final = ST.status_lines_merge(tables, feed_dir, state, periods)
    assert_same(final, con, history.MERGED_STATUS_COUNTERS_SQL.format(as_of=AS_OF))


def test_only_changed_groups_are_stored_again(spark, tables, scratch_dir):
    """A task gets another owner and is then removed (both changes are made up)."""
    periods, feed_dir, state = ReportPeriods(AS_OF), f"{scratch_dir}/feed", f"{scratch_dir}/state"
    report = ST.kept_lines(periods)
    task = open_tasks(counted_tasks(tables)).where("user_id > 1 AND project_id IS NOT NULL").first()
    changes = tables.task_rows.where(F.col("id") == task.id).withColumn("task_id", F.col("id"))
    changes = changes.withColumns({"user_id": F.lit(1), "received_at": F.lit(None)})
    lines = []
    for number, op in enumerate(["none", "write", "unlink"]):
        at = F.lit(f"2030-01-0{number + 1}").cast("timestamp_ntz")
        change = changes.withColumns({"change_id": F.lit(number), "op": F.lit(op), "write_date": at})
        typed = [F.col(c).cast(t).alias(c) for c, t in DECLARED_COLUMNS["project_task_log"].items()]
        change.select(typed).where("op <> 'none'").coalesce(1).write.mode("append").parquet(feed_dir)
        lines.append(rows_of(ST.status_lines_merge(tables, feed_dir, state, periods)))
    assert lines[0] == rows_of(report.count(tables)) and len({frozenset(found) for found in lines}) == 3
    assert lines[2] == rows_of(report.count(tables.with_tasks(tables.task_rows.where(F.col("id") != task.id))))
    sizes = {r.batch_id: r["count"] for r in report.stored(spark, state).groupBy("batch_id").count().collect()}
    assert sizes == {0: len(lines[0]), 1: 2, 2: 1}


def test_streams_before_any_change(spark, tables, scratch_dir):
    feed_dir = f"{scratch_dir}/feed"
    os.makedirs(feed_dir)
    periods = ReportPeriods(AS_OF)
    lines = ST.status_lines_stream(tables, feed_dir, f"{scratch_dir}/a", periods)
    assert rows_of(lines) == rows_of(status_lines(tables, periods))
    overview = ST.status_overview_stream(tables, feed_dir, f"{scratch_dir}/b")
    assert rows_of(overview) == rows_of(status_overview(tables))
    stored = ST.status_lines_merge(tables, feed_dir, f"{scratch_dir}/c", periods)
    expected = status_lines(tables, periods, with_id=False).select(*GROUP_KEYS, *COUNTERS)
    assert rows_of(stored) == rows_of(expected)
