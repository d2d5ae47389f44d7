"""Random small snapshots checked against a brute-force model of the rules.

Hypothesis builds task tables with NULLs, unknown owners, projects and
stages, inactive tasks, midnight and late-evening stage changes, and changes
with equal commit times; a plain-Python model states each rule directly.
"""

from __future__ import annotations

import collections
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from taskpulse.functions.periods import ReportPeriods
from taskpulse.operators.feed import task_snapshot_upsert
from taskpulse.plans.reports import status_lines, status_overview
from taskpulse.sources.tables import TaskTables

AS_OF = dt.date(2024, 3, 4)  # a Monday: last week is 26 Feb to 3 Mar
STAGE_IDS = [1, 2, 3, 7, 8, 9]
PROJECT_IDS = [1, 2]

days = st.integers(min_value=-45, max_value=45)
times = st.one_of(
    st.none(),
    st.builds(
        lambda d, h: dt.datetime.combine(AS_OF + dt.timedelta(days=d), dt.time()) + dt.timedelta(hours=h),
        days,
        st.sampled_from([0, 0, 9, 23]),
    ),
)
task_rows = st.lists(
    st.tuples(
        st.sampled_from([None, 1, 2, 3, 99]),
        st.sampled_from([None, 1, 2, 77]),
        st.sampled_from([None, 1, 2]),
        st.sampled_from([None, 1, 2, 3, 7, 8, 9, 50]),
        st.sampled_from([True, True, False, None]),
        st.one_of(st.none(), days.map(lambda d: AS_OF + dt.timedelta(days=d))),
        times,
    ),
    min_size=0,
    max_size=40,
)
stage_rows = st.lists(st.sampled_from([None, 1, 10, 99, 100, 150]), min_size=6, max_size=6)
link_rows = st.sets(st.tuples(st.sampled_from(STAGE_IDS), st.sampled_from([1, 2, 5])), max_size=12)

TASK_SCHEMA = (
    "id bigint, user_id bigint, project_id bigint, company_id bigint, stage_id bigint, "
    "active boolean, date_deadline date, date_last_stage_update timestamp_ntz"
)


def model_lines(tasks, sequences, links):
    seq = dict(zip(STAGE_IDS, sequences))
    closed = {
        s for s, p in links if p in PROJECT_IDS and (s in (7, 8) or (seq[s] is not None and seq[s] >= 100))
    }
    month_lo = dt.datetime(AS_OF.year, AS_OF.month, 1)
    month_hi = dt.datetime(2024, 3, 31)
    monday = AS_OF - dt.timedelta(days=AS_OF.weekday())
    week_lo = dt.datetime.combine(monday - dt.timedelta(days=7), dt.time())
    week_hi = dt.datetime.combine(monday - dt.timedelta(days=1), dt.time())
    today = dt.datetime.combine(AS_OF, dt.time())
    lines = collections.defaultdict(lambda: [0, 0, 0, 0])
    for _, user, project, company, stage, active, deadline, changed in tasks:
        if active is not True or stage not in seq:
            continue
        key = (user, project, company)
        finish = changed if changed is not None else today
        if stage not in closed:
            lines[key][0] += 1
            if deadline is not None and deadline < AS_OF:
                lines[key][1] += 1
        else:
            if month_lo <= finish <= month_hi:
                lines[key][2] += 1
            if week_lo <= finish <= week_hi:
                lines[key][3] += 1
    return {(k[0], k[1], *v, k[2]) for k, v in lines.items() if any(v)}


def build_tables(spark, tasks, sequences, links):
    frames = {
        "project_task": spark.createDataFrame(tasks, TASK_SCHEMA),
        "project_task_type": spark.createDataFrame(
            [(s, f"stage {s}", q) for s, q in zip(STAGE_IDS, sequences)], "id bigint, name string, sequence int"
        ),
        "project_task_type_rel": spark.createDataFrame(sorted(links), "type_id bigint, project_id bigint"),
        "project_project": spark.createDataFrame([(p, p) for p in PROJECT_IDS], "id bigint, analytic_account_id bigint"),
        "res_users": spark.createDataFrame([(1, "a", 1), (2, "b", 2), (3, "c", 2)], "id bigint, login string, partner_id bigint"),
    }
    return TaskTables.from_frames(frames)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=task_rows, sequences=stage_rows, links=link_rows)
def test_lines_and_overview_follow_the_rules(spark, rows, sequences, links):
    tasks = [(i + 1, *row) for i, row in enumerate(rows)]
    tables = build_tables(spark, tasks, sequences, links)
    got = {tuple(r)[1:] for r in status_lines(tables, ReportPeriods(AS_OF)).collect()}
    assert got == model_lines(tasks, sequences, links)
    ids = sorted(r.id for r in status_lines(tables, ReportPeriods(AS_OF)).collect())
    assert ids == list(range(1, len(ids) + 1))
    logins = {1: "a", 2: "b", 3: "c"}
    expected_overview = {
        (t[4], t[1], logins.get(t[1])) for t in tasks if t[5] is True and t[4] in STAGE_IDS
    }
    got_overview = {(r.stage_id, r.user_id, r.login) for r in status_overview(tables).collect()}
    assert got_overview == expected_overview


changes = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=8),
        st.sampled_from(["create", "write", "write", "unlink"]),
        st.integers(min_value=0, max_value=4),
        st.sampled_from([None, 1, 2]),
    ),
    max_size=25,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(snapshot_times=st.lists(st.one_of(st.none(), st.integers(0, 4)), min_size=5, max_size=5), log=changes)
def test_feed_merge_follows_the_rules(spark, snapshot_times, log):
    base = dt.datetime(2024, 12, 1)
    snapshot = [
        (i + 1, "t", 1, 1, 1, 1, True, None, None, base, None if h is None else base + dt.timedelta(hours=h))
        for i, h in enumerate(snapshot_times)
    ]
    # Each change also appears twice sometimes, as repeated deliveries do.
    rows = []
    for n, (task, op, h, user) in enumerate(log):
        values = (None,) * 8 if op == "unlink" else ("c", user, 1, 1, 1, True, None, None)
        row = (100 + n, task, op, base + dt.timedelta(hours=h), base + dt.timedelta(days=1), *values)
        rows.append(row)
        if n % 3 == 0:
            rows.append(row)
    tasks_df = spark.createDataFrame(
        snapshot,
        "id bigint, name string, user_id bigint, project_id bigint, company_id bigint, stage_id bigint, "
        "active boolean, date_deadline date, date_last_stage_update timestamp_ntz, "
        "create_date timestamp_ntz, write_date timestamp_ntz",
    )
    log_df = spark.createDataFrame(
        rows,
        "change_id bigint, task_id bigint, op string, write_date timestamp_ntz, received_at timestamp_ntz, "
        "name string, user_id bigint, project_id bigint, company_id bigint, stage_id bigint, "
        "active boolean, date_deadline date, date_last_stage_update timestamp_ntz",
    )
    got = {r.id: (r.user_id, r.write_date, r.create_date) for r in task_snapshot_upsert(tasks_df, log_df).collect()}

    expected = {}
    for task in range(1, 9):
        versions = []
        row = next((s for s in snapshot if s[0] == task), None)
        if row is not None:
            versions.append(((row[10] is not None, row[10] or dt.datetime.min, 0, -1), "row", row[2], row[10]))
        for change_id, task_id, op, when, _, _, user, *_ in set(rows):
            if task_id == task:
                versions.append(((True, when, 1, change_id), op, user, when))
        if not versions:
            continue
        _, op, user, when = max(versions)
        if op == "unlink":
            continue
        first_change = min((v[3] for v in versions if v[1] != "row"), default=None)
        created = row[9] if row is not None else first_change
        expected[task] = (user, when, created)
    assert got == expected
