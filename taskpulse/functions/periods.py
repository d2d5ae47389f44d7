"""Report date, period bounds and the task predicates built on them.

All bounds are computed from the report date with built-in date functions
and cast to TIMESTAMP_NTZ, so they never shift with the session time zone and
Catalyst folds them into literals when the report date is a literal.

Two ways to bound a period are offered:

* ``"midnight"`` (default): the period ends at 00:00 of its last day,
  inclusive. A stage change later on that last day falls outside. This is
  how the status report has always compared dates, so figures stay
  comparable with earlier ones.
* ``"calendar"``: the period takes whole days and ends just before 00:00 of
  the day after its last day.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

MIDNIGHT = "midnight"
CALENDAR = "calendar"
BOUNDS = (MIDNIGHT, CALENDAR)


def to_date(value: dt.date | dt.datetime | str | None) -> dt.date | None:
    """Normalise a report date given as a date, datetime or ISO string."""
    if value is None or (isinstance(value, dt.date) and not isinstance(value, dt.datetime)):
        return value
    if isinstance(value, dt.datetime):
        return value.date()
    return dt.date.fromisoformat(str(value))


def report_date(as_of: dt.date | dt.datetime | str | None = None) -> Column:
    """The date tasks are measured against: ``as_of``, or today when omitted."""
    day = to_date(as_of)
    return F.current_date() if day is None else F.lit(day)


def at_midnight(day: Column) -> Column:
    """A date as TIMESTAMP_NTZ at 00:00, free of any time-zone shift."""
    return day.cast("timestamp_ntz")


def month_bounds(day: Column) -> tuple[Column, Column]:
    """First and last day of ``day``'s month, each at 00:00 (TIMESTAMP_NTZ)."""
    return at_midnight(F.trunc(day, "month")), at_midnight(F.last_day(day))


def month_end_exclusive(day: Column) -> Column:
    """00:00 of the first day of the month after ``day``'s month."""
    return at_midnight(F.add_months(F.trunc(day, "month"), 1))


def last_week_bounds(day: Column) -> tuple[Column, Column]:
    """Monday and Sunday at 00:00 of the week before ``day``'s week.

    Weeks run Monday to Sunday; ``trunc(day, 'week')`` is the Monday of
    ``day``'s own week, so a Monday gives the Monday seven days earlier.
    """
    monday = F.trunc(day, "week")
    return at_midnight(F.date_sub(monday, 7)), at_midnight(F.date_sub(monday, 1))


def week_end_exclusive(day: Column) -> Column:
    """00:00 of the Monday that starts ``day``'s own week."""
    return at_midnight(F.trunc(day, "week"))


@dataclass(frozen=True)
class ReportPeriods:
    """The report date and the two finishing periods measured from it.

    ``as_of`` None means today (the session's ``current_date``).
    """

    as_of: dt.date | None = None
    bounds: str = MIDNIGHT

    def __post_init__(self) -> None:
        object.__setattr__(self, "as_of", to_date(self.as_of))
        if self.bounds not in BOUNDS:
            raise ValueError(f"bounds must be one of {BOUNDS}, not {self.bounds!r}")

    @property
    def day(self) -> Column:
        return report_date(self.as_of)

    @property
    def midnight(self) -> Column:
        return at_midnight(self.day)

    def finish_time(self, stage_change: str | Column = "date_last_stage_update") -> Column:
        """When a task finished: its last stage change, or the report date at 00:00."""
        return F.coalesce(_col(stage_change), self.midnight)

    def deadline_or_today(self, deadline: str | Column = "date_deadline") -> Column:
        return F.coalesce(_col(deadline), self.day)

    def past_deadline(self, deadline: str | Column = "date_deadline") -> Column:
        """Deadline strictly before the report date; a missing deadline is not past."""
        return F.coalesce(_col(deadline) < self.day, F.lit(False))

    def days_overdue(self, deadline: str | Column = "date_deadline") -> Column:
        return F.datediff(self.day, _col(deadline)).cast("bigint")

    def in_month(self, stage_change: str | Column = "date_last_stage_update") -> Column:
        """Finish time inside the report month."""
        lo, hi = month_bounds(self.day)
        t = self.finish_time(stage_change)
        if self.bounds == MIDNIGHT:
            return t.between(lo, hi)
        return (t >= lo) & (t < month_end_exclusive(self.day))

    def in_last_week(self, stage_change: str | Column = "date_last_stage_update") -> Column:
        """Finish time inside the week before the report week."""
        lo, hi = last_week_bounds(self.day)
        t = self.finish_time(stage_change)
        if self.bounds == MIDNIGHT:
            return t.between(lo, hi)
        return (t >= lo) & (t < week_end_exclusive(self.day))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
