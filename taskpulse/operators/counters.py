"""The four status counters per owner, project and company.

``status_counters`` computes all four in one pass: one scan of the tasks, a
broadcast join to the stage flags, and one two-phase hash aggregation whose
partial step collapses heavy owners (the shared support login, unassigned
tasks) on the map side before anything is shuffled. Tasks that feed no
counter are dropped before grouping, so a group whose tasks are all closed
outside both periods yields no line.

The four separate counts and their stacking and merging are kept as
operators too; they share the same predicates, and merging them gives the
same rows as the single pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskpulse.functions.periods import ReportPeriods
from taskpulse.operators.tasks import COUNTED_TASKS_CTE, closed_tasks, open_tasks

GROUP_KEYS = ("user_id", "project_id", "company_id")
COUNTERS = ("nbr_open", "nbr_open_delay", "nbr_done_month", "nbr_done_lastwk")


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy(*GROUP_KEYS).agg(F.count("id").alias(name))


def count_open(counted: DataFrame) -> DataFrame:
    """Open tasks per group."""
    return _count(open_tasks(counted), "nbr_open")


def count_delayed(counted: DataFrame, periods: ReportPeriods) -> DataFrame:
    """Open tasks past their deadline per group."""
    return _count(open_tasks(counted).where(periods.past_deadline()), "nbr_open_delay")


def count_done_month(counted: DataFrame, periods: ReportPeriods) -> DataFrame:
    """Closed tasks finished in the report month per group."""
    return _count(closed_tasks(counted).where(periods.in_month()), "nbr_done_month")


def count_done_last_week(counted: DataFrame, periods: ReportPeriods) -> DataFrame:
    """Closed tasks finished in the previous week per group."""
    return _count(closed_tasks(counted).where(periods.in_last_week()), "nbr_done_lastwk")


def stack_counters(parts: list[DataFrame]) -> DataFrame:
    """Stack partial counts; each row keeps its own counter, the others are 0."""
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.select(
        *GROUP_KEYS, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTERS]
    )


def unfold_counters(counters: DataFrame) -> DataFrame:
    """One row per group and non-zero counter, the other counters 0.

    The same rows as :func:`stack_counters` gives for the four partial counts,
    from the counters of one pass over the tasks.
    """
    alone = [
        F.struct(*[(F.col(c) if c == own else F.lit(0)).cast("bigint").alias(c) for c in COUNTERS])
        for own in COUNTERS
    ]
    rows = counters.select(*GROUP_KEYS, F.explode(F.array(*alone)).alias("only"))
    return rows.select(*GROUP_KEYS, "only.*").where(F.greatest(*COUNTERS) > 0)


def merge_counters(stacked: DataFrame) -> DataFrame:
    """Sum stacked counts into one row per group."""
    return stacked.groupBy(*GROUP_KEYS).agg(
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c) for c in COUNTERS]
    )


def counter_flags(counted: DataFrame, periods: ReportPeriods) -> DataFrame:
    """Group keys plus one boolean per counter, for tasks that feed any counter."""
    is_open = ~F.col("is_closed")
    flagged = counted.select(
        *GROUP_KEYS,
        is_open.alias("c_open"),
        (is_open & periods.past_deadline()).alias("c_delay"),
        (F.col("is_closed") & periods.in_month()).alias("c_month"),
        (F.col("is_closed") & periods.in_last_week()).alias("c_week"),
    )
    return flagged.where(F.col("c_open") | F.col("c_month") | F.col("c_week"))


def status_counters(counted: DataFrame, periods: ReportPeriods) -> DataFrame:
    """All four counters per group in a single aggregation; no all-zero rows."""
    return counter_flags(counted, periods).groupBy(*GROUP_KEYS).agg(
        F.count_if("c_open").alias("nbr_open"),
        F.count_if("c_delay").alias("nbr_open_delay"),
        F.count_if("c_month").alias("nbr_done_month"),
        F.count_if("c_week").alias("nbr_done_lastwk"),
    )


# --- SQL statements of the same results, for tests ---------------------------

_WITH_COUNTED = "WITH " + COUNTED_TASKS_CTE + "\n"
_KEYS = "user_id, project_id, company_id"

COUNT_OPEN_SQL = (
    _WITH_COUNTED
    + f"SELECT {_KEYS}, count(*) AS nbr_open FROM counted WHERE NOT is_closed GROUP BY {_KEYS}"
)

COUNT_DELAYED_SQL = (
    _WITH_COUNTED
    + f"SELECT {_KEYS}, count(*) AS nbr_open_delay FROM counted"
    + " WHERE NOT is_closed AND date_deadline < DATE '{as_of}'"
    + f" GROUP BY {_KEYS}"
)

COUNT_DONE_MONTH_SQL = (
    _WITH_COUNTED
    + f"SELECT {_KEYS}, count(*) AS nbr_done_month FROM counted, bounds"
    + " WHERE is_closed AND coalesce(date_last_stage_update, today) BETWEEN month_lo AND month_hi"
    + f" GROUP BY {_KEYS}"
)

COUNT_DONE_LAST_WEEK_SQL = (
    _WITH_COUNTED
    + f"SELECT {_KEYS}, count(*) AS nbr_done_lastwk FROM counted, bounds"
    + " WHERE is_closed AND coalesce(date_last_stage_update, today) BETWEEN week_lo AND week_hi"
    + f" GROUP BY {_KEYS}"
)

STACK_COUNTERS_SQL = (
    f"SELECT {_KEYS}, nbr_open, 0::BIGINT AS nbr_open_delay, 0::BIGINT AS nbr_done_month,"
    + " 0::BIGINT AS nbr_done_lastwk FROM ("
    + COUNT_OPEN_SQL
    + f") UNION ALL SELECT {_KEYS}, 0, nbr_open_delay, 0, 0 FROM ("
    + COUNT_DELAYED_SQL
    + f") UNION ALL SELECT {_KEYS}, 0, 0, nbr_done_month, 0 FROM ("
    + COUNT_DONE_MONTH_SQL
    + f") UNION ALL SELECT {_KEYS}, 0, 0, 0, nbr_done_lastwk FROM ("
    + COUNT_DONE_LAST_WEEK_SQL
    + ")"
)

MERGE_COUNTERS_SQL = (
    f"SELECT {_KEYS}, CAST(sum(nbr_open) AS BIGINT) AS nbr_open,"
    + " CAST(sum(nbr_open_delay) AS BIGINT) AS nbr_open_delay,"
    + " CAST(sum(nbr_done_month) AS BIGINT) AS nbr_done_month,"
    + " CAST(sum(nbr_done_lastwk) AS BIGINT) AS nbr_done_lastwk FROM ("
    + STACK_COUNTERS_SQL
    + f") GROUP BY {_KEYS}"
)
