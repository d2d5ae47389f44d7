"""Searching and displaying the overview and the lines.

These are the list filters a user applies on screen: "my tasks",
"unassigned", text search on stage name and login, selection by owner and
stage ids, and the columns each list shows. They are plain filters on the
report DataFrames. Text search is literal (``%`` and ``_`` are ordinary
characters) and compares Unicode lower-cased text on both sides.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskpulse.operators.counters import COUNTERS
from taskpulse.plans.reports import STATUS_LINES_SQL, STATUS_OVERVIEW_SQL
from taskpulse.sources.tables import TaskTables


def contains_ignoring_case(col: str | Column, term: str) -> Column:
    """``term`` occurs in ``col`` after lower-casing both; NULL never matches."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.contains(F.lower(c), F.lower(F.lit(term))), F.lit(False))


def my_tasks(overview: DataFrame, uid: int) -> DataFrame:
    """Overview rows of one user."""
    return overview.where(F.col("user_id") == F.lit(uid).cast("bigint"))


def unassigned(overview: DataFrame) -> DataFrame:
    """Overview rows of active tasks that have no owner."""
    return overview.where(F.col("user_id").isNull())


def my_or_unassigned(overview: DataFrame, uid: int) -> DataFrame:
    """Overview rows of one user or of nobody: what this user has or could take on."""
    return overview.where((F.col("user_id") == F.lit(uid).cast("bigint")) | F.col("user_id").isNull())


def search_text(
    overview: DataFrame, name_term: str | None = None, login_term: str | None = None
) -> DataFrame:
    """Overview rows whose stage name and login contain the given terms."""
    out = overview
    if name_term is not None:
        out = out.where(contains_ignoring_case("name", name_term))
    if login_term is not None:
        out = out.where(contains_ignoring_case("login", login_term))
    return out


def _in_ids(col: str, ids: Iterable[int]) -> Column:
    values = sorted({int(i) for i in ids})
    if not values:
        return F.lit(False)
    return F.coalesce(F.col(col).isin(values), F.lit(False))


def search_keys(
    overview: DataFrame,
    user_ids: Iterable[int] | None = None,
    stage_ids: Iterable[int] | None = None,
) -> DataFrame:
    """Overview rows selected by owner ids and stage ids (each optional)."""
    out = overview
    if user_ids is not None:
        out = out.where(_in_ids("user_id", user_ids))
    if stage_ids is not None:
        out = out.where(_in_ids("stage_id", stage_ids))
    return out


def display_columns(lines: DataFrame, multi_company: bool) -> DataFrame:
    """The lines as listed: owner and id hidden, company only for multi-company users."""
    cols = ["project_id", *COUNTERS]
    if multi_company:
        cols.append("company_id")
    return lines.select(*cols)


def overview_columns(overview: DataFrame) -> DataFrame:
    """The overview as listed: owner and login, once for each of the owner's stages."""
    return overview.select("user_id", "login")


def owner_search_lines(lines: DataFrame, tables: TaskTables, login_term: str) -> DataFrame:
    """Lines of every owner whose login contains ``login_term`` (any case)."""
    matching = tables.users.where(contains_ignoring_case("login", login_term)).select(
        F.col("id").alias("user_id")
    )
    return lines.join(matching, "user_id", "left_semi").select(*lines.columns)


# --- SQL statements of the same results, for tests ---------------------------

# The rows that a filter leaves of a numbered report are numbered anew, in the same order.
_SELECTION = "SELECT row_number() OVER (ORDER BY id) AS id, * EXCLUDE (id) FROM ("

MY_TASKS_SQL = _SELECTION + STATUS_OVERVIEW_SQL + ") WHERE user_id = {uid}"

MY_OR_UNASSIGNED_SQL = (
    _SELECTION + STATUS_OVERVIEW_SQL + ") WHERE user_id = {uid} OR user_id IS NULL"
)

OVERVIEW_COLUMNS_SQL = "SELECT user_id, login FROM (" + STATUS_OVERVIEW_SQL + ")"

UNASSIGNED_SQL = _SELECTION + STATUS_OVERVIEW_SQL + ") WHERE user_id IS NULL"

SEARCH_TEXT_SQL = (
    _SELECTION
    + STATUS_OVERVIEW_SQL
    + ") WHERE contains(lower(name), lower('{name_term}'))"
    + " AND contains(lower(login), lower('{login_term}'))"
)

SEARCH_KEYS_SQL = (
    _SELECTION
    + STATUS_OVERVIEW_SQL
    + ") WHERE user_id IN ({user_ids}) AND stage_id IN ({stage_ids})"
)

DISPLAY_COLUMNS_SQL = (
    "SELECT project_id, nbr_open, nbr_open_delay, nbr_done_month, nbr_done_lastwk, company_id"
    " FROM (" + STATUS_LINES_SQL + ")"
)

OWNER_SEARCH_LINES_SQL = (
    _SELECTION
    + STATUS_LINES_SQL
    + ") WHERE user_id IN (SELECT id FROM res_users"
    + " WHERE contains(lower(login), lower('{owner_login_term}')))"
)

OWNER_DRILLDOWN_SQL = (
    _SELECTION + STATUS_LINES_SQL + ") WHERE user_id IS NOT DISTINCT FROM {drill_uid}"
)
