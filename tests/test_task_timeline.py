"""Task states over time on a feed worked out by hand, and how well late tasks are foreseen."""

from __future__ import annotations

import datetime as dt

import pytest

from taskpulse import catalog
from taskpulse.operators.feed import task_deletions, task_snapshot_upsert
from taskpulse.operators.timeline import feed_gaps, task_history
from taskpulse.plans.flow import created_vs_finished, cumulative_flow, owner_week_trend
from taskpulse.plans.people import linked_accounts
from taskpulse.sources.tables import DECLARED_COLUMNS, TaskTables


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


MON, TUE, WED, THU = (ts(f"2024-03-0{day} 10:00:00") for day in (4, 5, 6, 7))


def change(change_id, task, op, at, user=1, stage=1, deadline=None):
    return (change_id, task, op, at, at, f"task {task}", user, 1, 1, stage, op != "unlink", deadline, at)


# Made-up feed. Task 1: created, moved, removed, created again; one change is delivered twice.
# Task 2 is stored only; task 3 is written without ever being created.
LOG = [
    change(1, 1, "create", MON, deadline=dt.date(2024, 3, 10)),
    change(2, 1, "write", TUE, stage=2),
    change(2, 1, "write", TUE, stage=2),
    change(3, 1, "unlink", WED),
    change(4, 1, "create", THU, user=2, deadline=dt.date(2024, 3, 10)),
    change(5, 3, "write", TUE),
]
TASKS = [(2, "stored", 1, 1, 1, 7, True, None, WED, MON, WED)]


@pytest.fixture(scope="module")
def tables(spark):
    rows = {
        "project_task": TASKS,
        "project_task_log": LOG,
        "project_task_type": [(1, "New", 1), (2, "Doing", 2), (7, "Done", 7)],
        "project_task_type_rel": [(1, 1), (2, 1), (7, 1)],
        "project_project": [(1, None)],
    }
    return TaskTables.from_frames(
        {
            name: spark.createDataFrame(values, ", ".join(f"{c} {t}" for c, t in DECLARED_COLUMNS[name].items()))
            for name, values in rows.items()
        }
    )


def values(df) -> set:
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_history_has_a_gap_while_a_task_is_removed(tables):
    history = task_history(tables.task_rows, tables.task_log)
    assert values(history.select("id", "valid_from", "valid_to", "stage_id")) == {
        (1, MON, TUE, 1),
        (1, TUE, WED, 2),
        (1, THU, None, 1),
        (2, WED, None, 7),
        (3, TUE, None, 1),
    }


def test_merge_and_deletions(tables):
    merged = task_snapshot_upsert(tables.task_rows, tables.task_log)
    assert values(merged.select("id", "user_id", "create_date")) == {(1, 2, MON), (2, 1, MON), (3, 1, TUE)}
    until_wednesday = tables.task_log.where("change_id <= 3")
    assert values(task_deletions(tables.task_rows, until_wednesday)) == {(1, WED)}


def test_lost_changes(tables):
    found = feed_gaps(tables.task_rows, tables.task_log)
    assert values(found.select("change_id", "missing")) == {(5, "create")}
    without_removal = feed_gaps(tables.task_rows, tables.task_log.where("change_id <> 3"))
    assert values(without_removal.select("change_id", "missing")) == {(4, "unlink"), (5, "create")}


def test_flow_counts_stages_at_the_end_of_each_day(tables):
    flow = cumulative_flow(tables, "2024-03-04", "2024-03-06").select("day", "stage_id", "tasks")
    monday, tuesday, wednesday = (dt.date(2024, 3, day) for day in (4, 5, 6))
    assert values(flow) == {
        (monday, 1, 1),
        (monday, None, 1),
        (tuesday, 2, 1),
        (tuesday, 1, 1),
        (tuesday, None, 1),
        (wednesday, 1, 1),
        (wednesday, 7, 1),
    }


def test_week_trend_follows_past_owners(tables):
    trend = owner_week_trend(tables, "2024-03-01", "2024-03-17")
    first, second = dt.date(2024, 3, 4), dt.date(2024, 3, 11)
    assert values(trend) == {(first, 1, 1, 0), (second, 1, 1, 0), (second, 2, 1, 1)}


def test_created_and_finished_in_one_week_leave_no_backlog(tables):
    assert values(created_vs_finished(tables, "2024-03-06", "2024-03-14")) == {(1, dt.date(2024, 3, 4), 1, 1, 0)}


def test_accounts_are_linked_through_chains(spark):
    # Made-up accounts: 9-7 share a partner, 7-5 a login but for case and spaces, 5-3 a partner.
    accounts = [(9, "a", 1), (7, " Émile", 1), (5, "émile ", 2), (3, None, 2), (2, " ", None), (1, "", None)]
    users = spark.createDataFrame(accounts, "id bigint, login string, partner_id bigint")
    assert values(linked_accounts(users)) == {(9, 3), (7, 3), (5, 3), (3, 3), (2, 2), (1, 1)}


def test_risk_beats_the_overall_share(spark, small_location):
    rows = catalog.delay_risk(spark, small_location).collect()
    assert all(0 <= r.risk <= 1 for r in rows)
    held_out = [r for r in rows if r.late is not None]
    share = sum(r.late for r in held_out) / len(held_out)
    error = sum((r.risk - r.late) ** 2 for r in held_out) / len(held_out)
    assert len(held_out) >= 30 and error < 0.7 * share * (1 - share)
