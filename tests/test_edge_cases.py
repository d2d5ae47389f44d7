"""A 20-task snapshot whose expected reports were worked out by hand.

The report date is Thursday 2024-02-08 in a leap February; its previous week
(Mon 29 Jan to Sun 4 Feb) straddles two months. Each task row exercises one
rule: inactive or stage-less tasks, deadlines on and before the report date,
period bounds at 00:00 and later on the last day, a closed stage linked only
to another project, a high-sequence stage linked to no existing project, and
owners, projects and companies that are NULL.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from taskpulse.functions.periods import CALENDAR, ReportPeriods
from taskpulse.operators.stages import ClosingRule, closed_stages, stage_rank
from taskpulse.plans import reports as R
from taskpulse.plans import search as Q
from taskpulse.plans import totals as A
from taskpulse.plans.export import export_json_pages
from taskpulse.sources.tables import TaskTables

AS_OF = dt.date(2024, 2, 8)


def d(s):
    return dt.date.fromisoformat(s) if s else None


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


# (id, user, project, company, stage, active, deadline, last stage change)
TASKS = [
    (1, 1, 100, 1, 1, True, "2024-02-07", None),
    (2, 1, 100, 1, 1, True, "2024-02-08", None),
    (3, 1, 100, 1, 2, True, None, None),
    (4, 1, 100, 1, 7, True, "2024-01-01", "2024-02-01 00:00:00"),
    (5, 1, 100, 1, 8, True, None, "2024-01-29 00:00:00"),
    (6, 1, 100, 1, 7, True, None, "2024-02-04 00:00:00"),
    (7, 1, 100, 1, 7, True, None, "2024-02-04 09:00:00"),
    (8, 1, 100, 1, 7, True, None, "2024-02-29 00:00:00"),
    (9, 1, 100, 1, 7, True, None, "2024-02-29 09:00:00"),
    (10, 1, 100, 1, 9, True, None, None),
    (11, 1, 100, 2, 1, True, None, None),
    (12, 2, 200, 1, 10, True, "2024-01-15", "2024-02-02 00:00:00"),
    (13, 3, 300, 1, 11, True, None, None),
    (14, None, 100, 1, 1, True, None, None),
    (15, 2, None, 1, 4, True, None, None),
    (16, 4, 200, None, 3, True, None, None),
    (17, 4, 100, 1, 7, True, None, "2023-12-01 00:00:00"),
    (18, 2, 100, 1, 1, False, "2024-01-01", None),
    (19, 2, 100, 1, 1, None, "2024-01-01", None),
    (20, 2, 100, 1, None, True, "2024-01-01", None),
]
STAGES = [
    (1, "New", 1),
    (2, "Doing", 10),
    (3, "Review", 10),
    (4, "Parked", None),
    (7, "Done", 20),
    (8, "Cancelled", 30),
    (9, "Shipped", 100),
    (10, "Orphan", 120),
    (11, "Almost", 99),
]
LINKS = [(1, 100), (2, 100), (3, 100), (4, 100), (7, 100), (8, 100), (1, 200), (7, 200),
         (9, 200), (11, 200), (10, 999)]
PROJECTS = [(100, 1000), (200, 2000), (300, 2000)]
# Made-up accounts, logins and people for the test.
ACCOUNTS = [(1000, "Website"), (2000, "Warehouse")]
USERS = [(1, "ana", 11), (2, "ben", 12), (3, "ben.alt", 12), (4, "zoe", 14)]
PARTNERS = [(11, "Ana"), (12, "Ben"), (14, "Zoë")]

EXPECTED_OVERVIEW = {
    (1, 1, "New", 1, "ana"),
    (2, 1, "New", None, None),
    (3, 2, "Doing", 1, "ana"),
    (4, 3, "Review", 4, "zoe"),
    (5, 7, "Done", 1, "ana"),
    (6, 7, "Done", 4, "zoe"),
    (7, 8, "Cancelled", 1, "ana"),
    (8, 11, "Almost", 3, "ben.alt"),
    (9, 9, "Shipped", 1, "ana"),
    (10, 10, "Orphan", 2, "ben"),
    (11, 4, "Parked", 2, "ben"),
}
EXPECTED_LINES = {
    (1, 1, 100, 3, 1, 5, 3, 1),
    (2, 1, 100, 1, 0, 0, 0, 2),
    (3, 2, 200, 1, 1, 0, 0, 1),
    (4, 2, None, 1, 0, 0, 0, 1),
    (5, 3, 300, 1, 0, 0, 0, 1),
    (6, 4, 200, 1, 0, 0, 0, None),
    (7, None, 100, 1, 0, 0, 0, 1),
}
EXPECTED_EXPORT = {
    (1, "Ana", "Website", 3, 1, 5, 3),
    (2, "Ana", "Website", 1, 0, 0, 0),
    (3, "Ben", "Warehouse", 2, 1, 0, 0),
    (4, "Zoë", "Warehouse", 1, 0, 0, 0),
}


@pytest.fixture(scope="module")
def tables(spark):
    frames = {
        "project_task": spark.createDataFrame(
            [(i, u, p, c, s, a, d(dl), ts(up)) for i, u, p, c, s, a, dl, up in TASKS],
            "id bigint, user_id bigint, project_id bigint, company_id bigint, stage_id bigint, "
            "active boolean, date_deadline date, date_last_stage_update timestamp_ntz",
        ),
        "project_task_type": spark.createDataFrame(STAGES, "id bigint, name string, sequence int"),
        "project_task_type_rel": spark.createDataFrame(LINKS, "type_id bigint, project_id bigint"),
        "project_project": spark.createDataFrame(PROJECTS, "id bigint, analytic_account_id bigint"),
        "account_analytic_account": spark.createDataFrame(ACCOUNTS, "id bigint, name string"),
        "res_users": spark.createDataFrame(USERS, "id bigint, login string, partner_id bigint"),
        "res_partner": spark.createDataFrame(PARTNERS, "id bigint, name string"),
    }
    return TaskTables.from_frames(frames)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_closed_stages_are_global_and_linked(tables):
    assert {r[0] for r in closed_stages(tables).collect()} == {7, 8, 9}


def test_overview(tables):
    assert rows(R.status_overview(tables)) == EXPECTED_OVERVIEW


def test_lines(tables):
    assert rows(R.status_lines(tables, ReportPeriods(AS_OF))) == EXPECTED_LINES


def test_lines_with_whole_day_periods(tables):
    got = rows(R.status_lines(tables, ReportPeriods(AS_OF, CALENDAR)))
    expected = (EXPECTED_LINES - {(1, 1, 100, 3, 1, 5, 3, 1)}) | {(1, 1, 100, 3, 1, 6, 4, 1)}
    assert got == expected


def test_export(tables):
    assert rows(R.export_rows(tables, ReportPeriods(AS_OF))) == EXPECTED_EXPORT


def test_stage_rank(tables):
    ranked = stage_rank(tables).orderBy("project_id", "rn").collect()
    by_project = {}
    for r in ranked:
        by_project.setdefault(r.project_id, []).append(r.type_id)
    assert by_project[100] == [4, 8, 7, 2, 3, 1]
    assert by_project[200] == [9, 11, 7, 1]


def test_owners_per_stage(tables):
    got = {r.stage_id: r.owners for r in A.owners_by_stage(tables).collect()}
    assert got == {1: 2, 7: 2, 2: 1, 3: 1, 4: 1, 8: 1, 9: 1, 10: 1, 11: 1}


@pytest.mark.parametrize(
    "selection, expected_ids",
    [
        ([(1, 1)], {1, 2}),
        ([(1, 1), (2, 1)], {1, 2}),
        ([(1, None)], {7}),
        ([(1, 1), (3, 4)], set()),
        ([], {1, 2, 3, 4, 5, 6, 7}),
        ([(1, 1), (1, 1)], {1, 2}),
    ],
)
def test_drilldown(tables, selection, expected_ids):
    lines = R.status_lines(tables, ReportPeriods(AS_OF))
    assert {r.id for r in R.owner_drilldown(lines, selection).collect()} == expected_ids


def test_list_filters(tables):
    overview = R.status_overview(tables)
    assert {r.id for r in Q.my_tasks(overview, 2).collect()} == {10, 11}
    assert {r.id for r in Q.unassigned(overview).collect()} == {2}
    assert {r.id for r in Q.search_text(overview, login_term="BEN").collect()} == {8, 10, 11}
    assert {r.id for r in Q.search_text(overview, name_term="do").collect()} == {3, 5, 6}
    assert {r.id for r in Q.search_keys(overview, user_ids=[]).collect()} == set()
    assert {r.id for r in Q.search_keys(overview, user_ids=[4, 4], stage_ids=[3]).collect()} == {4}


def test_literal_search_terms(tables):
    overview = R.status_overview(tables)
    assert Q.search_text(overview, login_term="%").count() == 0
    assert Q.search_text(overview, login_term="_").count() == 0


def test_json_pages(tables):
    export = R.export_rows(tables, ReportPeriods(AS_OF))
    pages = {r.page: json.loads(r.document) for r in export_json_pages(export, 3).collect()}
    assert sorted(pages) == [0, 1]
    ids = [row["id"] for p in sorted(pages) for row in pages[p]["result"]]
    assert ids == [1, 2, 3, 4]
    assert pages[1]["result"][0]["User"] == "Zoë"


def test_json_page_for_no_rows(tables):
    export = R.export_rows(tables, ReportPeriods(AS_OF)).where(F.lit(False))
    docs = [(r.page, r.document) for r in export_json_pages(export, 10).collect()]
    assert docs == [(0, '{"result":[]}')]


def test_display_columns(tables):
    lines = R.status_lines(tables, ReportPeriods(AS_OF))
    assert Q.display_columns(lines, False).columns == [
        "project_id", "nbr_open", "nbr_open_delay", "nbr_done_month", "nbr_done_lastwk"
    ]
    assert Q.display_columns(lines, True).columns[-1] == "company_id"


def test_custom_closing_rule(tables):
    by_sequence = ClosingRule(stage_ids=(), min_sequence=100)
    assert {r[0] for r in closed_stages(tables, by_sequence).collect()} == {9}
    by_id = ClosingRule(stage_ids=(7,), min_sequence=1000)
    assert {r[0] for r in closed_stages(tables, by_id).collect()} == {7}
    lines = rows(R.status_lines(tables, ReportPeriods(AS_OF), by_id))
    # Tasks in stage 8 and 9 are open now; stage 7 still closes tasks 4, 6-9 and 17.
    line = next(r for r in lines if r[1:3] == (1, 100) and r[7] == 1)
    assert line[3:7] == (5, 1, 4, 2)
