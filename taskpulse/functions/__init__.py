"""Column expressions: report date, period bounds and task predicates."""

from taskpulse.functions.periods import (
    CALENDAR,
    MIDNIGHT,
    ReportPeriods,
    last_week_bounds,
    month_bounds,
    report_date,
)

__all__ = [
    "CALENDAR",
    "MIDNIGHT",
    "ReportPeriods",
    "last_week_bounds",
    "month_bounds",
    "report_date",
]
