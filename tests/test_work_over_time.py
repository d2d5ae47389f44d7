"""Pace, sessions, stage paths, handovers, sketches and pseudonymised copies."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import math

import numpy as np
import pytest

from taskpulse import catalog
from taskpulse.operators import tasks as T
from taskpulse.plans import handovers, pace, paths, pseudonyms, sessions, shifts, sketches, totals
from taskpulse.sources.tables import DECLARED_COLUMNS, read_task_tables
from tests.conftest import assert_same, duck, rows_of


@pytest.fixture(params=["small", "odd"])
def location(request, small_location, odd_location):
    return small_location if request.param == "small" else odd_location


def test_counters_of_all_levels(spark, location):
    sql = totals.COUNTERS_ALL_LEVELS_SQL.format(**catalog.SQL_PARAMS)
    assert_same(catalog.counters_all_levels(spark, location), duck(location), sql)


def test_no_lines_give_no_levels(spark, small_location):
    nothing = catalog._lines(spark, small_location).where("false")
    assert totals.counters_all_levels(nothing).count() == 0


def test_time_to_finish_curve(spark, location):
    got = {(r.project_id, r.days): tuple(r)[2:] for r in catalog.time_to_finish_curve(spark, location).collect()}
    stated = duck(location).execute(pace.TIME_TO_FINISH_CURVE_SQL.format(**catalog.SQL_PARAMS)).fetchall()
    assert got == {(r[0], r[1]): (*r[2:4], pytest.approx(r[4])) for r in stated}


def chances_by_week(tasks: int, weekly: list[int], weeks: int) -> list[float]:
    """The chance that ``tasks`` are finished after 0, 1, ... weeks, week by week."""
    spread, out = collections.Counter({0: 1.0}), []
    for _ in range(weeks + 1):
        out.append(sum(p for n, p in spread.items() if n >= tasks))
        following = collections.Counter()
        for (n, p), drawn in itertools.product(spread.items(), weekly):
            following[min(tasks, n + drawn)] += p / len(weekly)
        spread = following
    return out


@pytest.mark.parametrize("tasks,weekly", [(1, [1]), (7, [0, 0, 1]), (30, [2, 5, 0, 9]), (12, [40, 0]), (25, [5, 5, 5])])
def test_weeks_until_the_backlog_is_done(tasks, weekly):
    found = pace.weeks_until(tasks, np.array(weekly), (0.5, 0.85))
    chances = chances_by_week(tasks, weekly, max(found))
    for weeks, low, high in zip(found, (0.48, 0.83), (0.52, 0.87)):
        assert chances[weeks] >= low and chances[weeks - 1] < high


def test_forecasts_of_very_large_backlogs_follow_the_mean():
    few = pace.weeks_until(10_000_000, np.array([1_000_000, 1_000_000]), (0.5,))
    many = pace.weeks_until(10_000_000, np.array([900, 1_100]), (0.5, 0.85))
    assert few == [10] and abs(many[0] - 10_000) <= 2 and many[0] < many[1] < 10_050


def test_backlog_forecast_counts(spark, location):
    sql = "WITH " + T.COUNTED_TASKS_CTE.format(**catalog.SQL_PARAMS) + """
        SELECT project_id, count(*) FILTER (NOT is_closed) AS open_tasks, count(*) FILTER (
            is_closed AND CAST(date_last_stage_update AS DATE) BETWEEN DATE '2024-09-09' AND DATE '2024-12-01') AS finished
        FROM counted GROUP BY project_id HAVING open_tasks > 0"""
    got = catalog.backlog_forecast(spark, location)
    assert_same(got.select("project_id", "open_tasks", "finished"), duck(location), sql)
    assert all((r.finished > 0) == (r.p50_weeks is not None and r.p50_weeks <= r.p85_weeks) for r in got.collect())


def test_overdue_quantiles_from_stored_summaries(spark, location, scratch_dir):
    delayed = catalog.delayed_task_list(spark, location).cache()
    path = f"{scratch_dir}/summaries"
    sketches.store_overdue_summaries(delayed, path)
    values = collections.defaultdict(list)
    for r in delayed.collect():
        values[r.project_id].append(r.days_overdue)
    known = list(values)
    sets = {"all": known, "half": known[::2] * 2, "nobody": [None], "unknown": [-5], "empty": []}
    got = {r.set_name: r for r in sketches.overdue_quantiles(spark, path, sets).collect()}
    assert got.keys() == sets.keys()
    for name, ids in sets.items():
        days = sorted(d for i in set(ids) for d in values.get(i, []))
        row = got[name]
        assert row.delayed == len(days)
        for share, found in ((0.5, row.p50_days), (0.9, row.p90_days)):
            if not days:
                assert found is None
                continue
            rank = math.ceil(share * len(days))
            ranks = [k for k, d in enumerate(days, 1) if d == found]
            assert min(abs(k - rank) for k in ranks) <= 0.02 * len(days)


def test_work_sessions(spark, location):
    sql = sessions.WORK_SESSIONS_SQL.format(**catalog.SQL_PARAMS)
    assert_same(catalog.work_sessions(spark, location), duck(location), sql)


def test_sessions_pass_midnight_and_end_after_the_gap(spark):
    """Changes of one owner, made up for the test: 22:00, 23:30, 01:00, then one gap and a microsecond later."""
    start = dt.datetime(2024, 11, 30, 22)
    times = [start, start + dt.timedelta(minutes=90), start + dt.timedelta(hours=3)]
    times += [times[-1] + dt.timedelta(minutes=90, microseconds=1)]
    rows = [(k, 7 + k % 2, "write", 5, t) for k, t in enumerate(times)]
    log = spark.createDataFrame(rows + rows[:2], "change_id long, task_id long, op string, user_id long, write_date timestamp_ntz")
    got = sorted(tuple(r) for r in sessions.work_sessions(log, dt.timedelta(minutes=90)).collect())
    assert got == [(5, times[0], times[2], 3, 2), (5, times[3], times[3], 1, 1)]


@pytest.mark.parametrize("minutes", [1, 700, 1440, 5000])
def test_sessions_with_other_gaps(spark, small_location, minutes):
    got = sessions.work_sessions(read_task_tables(spark, small_location).task_log, dt.timedelta(minutes=minutes))
    assert_same(got, duck(small_location), sessions.WORK_SESSIONS_SQL.format(gap_minutes=minutes))


def test_sessions_of_odd_changes(spark):
    """Made up for the test: copies, and changes without task, owner, kind or time."""
    noon, late = dt.datetime(2024, 11, 30, 12), dt.datetime(2024, 11, 30, 23, 59, 59, 999999)
    rows = [(1, None, "write", 5, noon), (2, 7, "write", 5, noon), (3, 7, "write", None, noon), (4, 7, None, 5, noon)]
    rows += [(5, 7, "unlink", 5, noon), (6, 7, "write", 5, None), (7, 8, "create", 5, late), (8, 9, "write", 5, late + dt.timedelta(minutes=90))]
    log = spark.createDataFrame(rows * 2, "change_id long, task_id long, op string, user_id long, write_date timestamp_ntz")
    got = sorted(tuple(r) for r in sessions.work_sessions(log, dt.timedelta(minutes=90)).collect())
    assert got == [(5, noon, noon, 2, 1), (5, late, late + dt.timedelta(minutes=90), 2, 2)]
    assert sessions.work_sessions(log.limit(0), dt.timedelta(minutes=90)).count() == 0


def test_sessions_read_changes_once(spark, small_location):
    got = catalog.work_sessions(spark, small_location)
    got.collect()
    plan = got._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1


def stage_paths(location: str) -> dict[int, list[tuple]]:
    found = collections.defaultdict(list)
    sql = """SELECT DISTINCT l.task_id, l.write_date, l.change_id, l.stage_id FROM project_task_log l
             JOIN project_task_type s ON s.id = l.stage_id
             WHERE op IN ('create', 'write') AND date_last_stage_update = write_date ORDER BY ALL"""
    for task, time, _, stage in duck(location).execute(sql).fetchall():
        found[task].append((stage, time))
    return found


@pytest.mark.parametrize("least", [2, 4])
def test_stage_path_patterns(spark, location, least):
    counts = collections.Counter()
    for moves in stage_paths(location).values():
        stages = [stage for stage, _ in moves]
        counts.update({p for n in range(1, len(stages) + 1) for p in itertools.combinations(stages, n)})
    got = paths.stage_path_patterns(read_task_tables(spark, location), least).collect()
    assert {tuple(r.stages): r.tasks for r in got} == {p: n for p, n in counts.items() if n >= least}
    assert len(got) == len({tuple(r.stages) for r in got})


def test_no_task_has_a_pattern_that_often(spark, small_location):
    assert paths.stage_path_patterns(read_task_tables(spark, small_location), 10**6).count() == 0


def test_days_to_done(spark, location):
    closed = {r[0] for r in duck(location).execute(catalog.S.CLOSED_STAGES_SQL).fetchall()}
    stays = [
        (a, b, (until - since) / dt.timedelta(days=1))
        for moves in stage_paths(location).values()
        for (a, since), (b, until) in zip(moves, moves[1:])
        if a not in closed
    ]
    leads = set(closed)
    while more := {a for a, b, _ in stays if b in leads} - leads:
        leads |= more
    stays = [s for s in stays if s[1] in leads]
    got = {r.stage_id: r for r in catalog.days_to_done_by_stage(spark, location).collect()}
    assert got.keys() == {a for a, _, _ in stays}
    for stage, row in got.items():
        own = [s for s in stays if s[0] == stage]
        after = [0 if b in closed else got[b].days_to_done for _, b, _ in own]
        assert row.stays == len(own) and row.stay_days == pytest.approx(np.mean([d for *_, d in own]))
        assert row.days_to_done == pytest.approx(row.stay_days + np.mean(after))


def test_level_starts_cost_least():
    draw = np.random.default_rng(3)

    def cost(moves, starts, penalty):
        parts = np.split(moves, starts[1:])
        return sum(-p.sum() * math.log(p.sum() / len(p)) if p.sum() else 0 for p in parts) + penalty * (len(parts) - 1)

    for _ in range(30):
        moves = np.concatenate([draw.poisson(draw.choice([0, 1, 6, 20]), draw.integers(1, 5)) for _ in range(3)])
        every = (c for n in range(len(moves)) for c in itertools.combinations(range(1, len(moves)), n))
        least = min(cost(moves, [0, *c], 2.0) for c in every)
        assert cost(moves, shifts.level_starts(moves, 2.0), 2.0) == pytest.approx(least)


def test_flow_periods_cover_every_day_once(spark, location):
    found = collections.defaultdict(list)
    for r in catalog.flow_change_points(spark, location).collect():
        found[r.stage_id].append(r)
    sql = """SELECT stage_id, count(DISTINCT change_id) FROM project_task_log
             WHERE op IN ('create', 'write') AND date_last_stage_update = write_date
               AND CAST(write_date AS DATE) BETWEEN DATE '2024-09-01' AND DATE '2024-12-31' GROUP BY stage_id"""
    assert {s: sum(r.moves for r in rows) for s, rows in found.items()} == dict(duck(location).execute(sql).fetchall())
    for rows in found.values():
        rows.sort(key=lambda r: r.first_day)
        assert (rows[0].first_day, rows[-1].last_day) == (catalog.FLOW_START, catalog.FLOW_END)
        assert all(a.last_day + dt.timedelta(days=1) == b.first_day for a, b in zip(rows, rows[1:]))


def test_handover_rank_solves_its_equations(spark, location):
    pairs = duck(location).execute(handovers.HANDOVERS_SQL).fetchall()
    tables = read_task_tables(spark, location)
    got = {r.user_id: r for r in handovers.handover_rank(tables.task_rows, tables.task_log).collect()}
    given, received = collections.Counter(), collections.Counter()
    for giver, receiver, n in pairs:
        given[giver] += n
        received[receiver] += n
    assert {u: (r.given, r.received) for u, r in got.items()} == {u: (given[u], received[u]) for u in {*given, *received}}
    lost = sum(r.rank for r in got.values() if not r.given) / len(got)
    for user, row in got.items():
        arrived = sum(got[g].rank * n / given[g] for g, r, n in pairs if r == user)
        assert row.rank == pytest.approx(0.15 + 0.85 * (arrived + lost), abs=1e-6)


def test_handover_steps_broadcast_nothing(spark, small_location, monkeypatch, capsys):
    """A broadcast passes through the driver, and there can be a hundred steps."""
    store, steps = handovers.stored_once, []

    def explained(frame, purpose):
        if purpose.startswith("handover-"):
            steps.append(purpose)
            frame.explain()
        return store(frame, purpose)

    monkeypatch.setattr(handovers, "stored_once", explained)
    tables = read_task_tables(spark, small_location)
    assert handovers.handover_rank(tables.task_rows, tables.task_log).count() and steps.count("handover-ranks") > 1
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def test_pseudonymised_tables_keep_counters_and_joins(spark, location, scratch_dir):
    tables = read_task_tables(spark, location)
    pseudonyms.write_pseudonymised_tables(tables, f"{scratch_dir}/a", "made-up secret")
    pseudonyms.write_pseudonymised_tables(tables, f"{scratch_dir}/b", "another made-up secret")
    before, after = duck(location), duck(f"{scratch_dir}/a")
    for table, columns in DECLARED_COLUMNS.items():
        personal = pseudonyms.PERSONAL_COLUMNS.get(table, {})
        kept = ", ".join(c for c in columns if c not in personal) or "1"
        hidden = ", ".join(f"count({c}), count(DISTINCT {c})" for c in personal) or "1"
        for sql in (f"SELECT {kept} FROM {table}", f"SELECT count(*), {hidden} FROM {table}"):
            rows = [collections.Counter(con.execute(sql).fetchall()) for con in (before, after)]
            assert rows[0] == rows[1], table
        for column in personal:
            sql = f"SELECT DISTINCT {column} FROM {table} WHERE {column} IS NOT NULL"
            old, new, other = (set(con.execute(sql).fetchall()) for con in (before, after, duck(f"{scratch_dir}/b")))
            assert not (old & new or new & other)
    joined = """SELECT count(*), count(DISTINCT t.id) FROM project_task t JOIN res_users u ON u.id = t.user_id
                JOIN res_partner p ON p.id = u.partner_id"""
    assert before.execute(joined).fetchall() == after.execute(joined).fetchall()
    lines = [catalog._lines(spark, place).drop("user_id") for place in (location, f"{scratch_dir}/a")]
    assert rows_of(lines[0]) == rows_of(lines[1])


def test_keyed_digest_is_hmac(spark):
    import hashlib
    import hmac

    from pyspark.sql import functions as F

    for secret in ("short", "long " * 30):
        got = spark.range(1).select(pseudonyms.keyed_digest(secret, F.lit("some text"))).first()[0]
        assert got == hmac.new(secret.encode(), b"some text", hashlib.sha256).hexdigest()


def test_replaced_ids_keep_their_sign_and_differ(spark):
    from pyspark.sql import functions as F

    ids = [*range(-50, 50), 2**40, 2**63 - 1, -(2**63)]
    frame = spark.createDataFrame([(i,) for i in ids], "id long")
    new = [r[0] for r in frame.select(pseudonyms.replaced_id("made-up secret", "user id", F.col("id"))).collect()]
    assert len(set(new)) == len(ids) and [n < 0 for n in new] == [i < 0 for i in ids]
