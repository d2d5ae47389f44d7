"""How fast projects finish their tasks, and when they will be through."""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskpulse.functions.periods import ReportPeriods
from taskpulse.operators.tasks import COUNTED_TASKS_CTE

#: Open tasks up to which a forecast is exact. More are counted in larger lots or, where
#: they take over this many weeks, by the normal distribution that so many draws come near.
EXACT_TASKS, MANY_WEEKS = 1 << 22, 4_000


def time_to_finish_curve(counted: DataFrame, periods: ReportPeriods) -> DataFrame:
    """Share of each project's tasks still open so many days after creation (Kaplan-Meier estimate).

    ``counted`` are counted tasks with ``create_date``. Tasks not finished by
    the report date stay at risk up to their age then, so young projects don't
    look faster than they are. One row per project and age at which some task
    finished. Tasks are first counted per age, so the running sums see at most
    one row per project and day.
    """
    created = F.to_date("create_date")
    finished_on = F.coalesce(F.to_date("date_last_stage_update"), periods.day)
    is_finished = F.col("is_closed") & (finished_on <= periods.day)
    days = F.datediff(F.when(is_finished, finished_on).otherwise(periods.day), created)
    ages = (
        counted.where(created <= periods.day)
        .groupBy("project_id", F.greatest(days, F.lit(0)).cast("bigint").alias("days"))
        .agg(F.count(F.lit(1)).alias("tasks"), F.count_if(is_finished).alias("finished"))
    )
    of_project = Window.partitionBy("project_id")
    known = ages.withColumn("at_risk", F.sum("tasks").over(of_project.orderBy(F.desc("days")))).where("finished > 0")
    stays_open = 1 - F.col("finished") / F.col("at_risk")
    return known.select(
        "project_id", "days", "at_risk", "finished", F.product(stays_open).over(of_project.orderBy("days")).alias("open_share")
    )


def weeks_until(tasks: int, weekly: np.ndarray, chances: tuple[float, ...]) -> list[int]:
    """The first week by which at least ``tasks`` are finished, with each of the given chances.

    Every week finishes one of the ``weekly`` numbers, drawn with equal chances.
    The spread of the total after 1, 2, 4, ... weeks comes from adding that of
    half the weeks to itself (a convolution), totals of ``tasks`` and more
    being one case. Those spreads are then put together to the last week
    before each chance is reached.
    """
    if tasks > max(EXACT_TASKS, MANY_WEEKS * weekly.mean()):
        mean, deviation = weekly.mean(), weekly.std()
        leads = [NormalDist().inv_cdf(chance) * deviation for chance in chances]
        roots = [(lead + math.sqrt(lead**2 + 4 * mean * (tasks - 0.5))) / (2 * mean) for lead in leads]
        return [math.ceil(root**2) for root in roots]
    lot = -(-tasks // EXACT_TASKS)
    # In lots, each week's number is up to half a lot off, so the goal is lower by as much.
    goal = tasks if lot == 1 else int((tasks - tasks / weekly.mean() * lot / 2) / lot)
    drawn = np.minimum(np.rint(weekly / lot).astype(np.int64), goal)
    size = 1 << (2 * goal + 1).bit_length()

    def added(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        total = np.fft.irfft(np.fft.rfft(a, size) * np.fft.rfft(b, size), size)
        return np.append(total[:goal], total[goal:].sum()).clip(0)

    spreads = [np.bincount(drawn, minlength=goal + 1) / len(drawn)]
    while spreads[-1][goal] < max(chances):
        spreads.append(added(spreads[-1], spreads[-1]))
    found = []
    for chance in chances:
        weeks, so_far = 0, np.zeros(goal + 1)
        so_far[0] = 1.0
        for power in reversed(range(len(spreads))):
            ahead = added(so_far, spreads[power])
            if ahead[goal] < chance:
                weeks, so_far = weeks + (1 << power), ahead
        found.append(weeks + 1)
    return found


def _forecast(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        weeks = [
            weeks_until(tasks, np.asarray(weekly, np.int64), (0.5, 0.85)) if finished else [None, None]
            for tasks, finished, weekly in zip(batch["open_tasks"], batch["finished"], batch["weekly"])
        ]
        out = batch[["project_id", "open_tasks", "finished"]].copy()
        out[["p50_weeks", "p85_weeks"]] = pd.DataFrame(weeks, index=batch.index, columns=["a", "b"], dtype="Int64")
        yield out


def backlog_forecast(counted: DataFrame, periods: ReportPeriods, weeks: int) -> DataFrame:
    """Weeks until each project has finished its open tasks, with a chance of 50 and of 85 %.

    The pace of every coming week is that of one of the past ``weeks`` whole
    weeks (Monday to Sunday) before the report week, drawn at random; no tasks
    are added. Both are NULL for a project that finished nothing in that time.
    Projects meet Python as one row each, with their weekly numbers.
    """
    if weeks < 1:
        raise ValueError("weeks must be at least 1")
    this_week = F.trunc(periods.day, "week")
    ago = F.floor(F.datediff(F.date_sub(this_week, 1), F.to_date("date_last_stage_update")) / 7)
    is_open = ~F.col("is_closed")
    past = [F.count_if(~is_open & (ago == k)).alias(f"week_{k}") for k in range(weeks)]
    paces = counted.groupBy("project_id").agg(F.count_if(is_open).alias("open_tasks"), *past).where("open_tasks > 0")
    weekly = [F.col(f"week_{k}") for k in range(weeks)]
    rows = paces.select("project_id", "open_tasks", sum(weekly, F.lit(0)).alias("finished"), F.array(*weekly).alias("weekly"))
    # Ids travel as text, since a NULL among numbers would turn them into floats.
    rows = rows.withColumn("project_id", F.col("project_id").cast("string")).repartition("project_id")
    out = rows.mapInPandas(
        _forecast, "project_id string, open_tasks bigint, finished bigint, p50_weeks bigint, p85_weeks bigint"
    )
    return out.withColumn("project_id", F.col("project_id").cast("bigint"))


# --- SQL statement of the same result, for tests -----------------------------

TIME_TO_FINISH_CURVE_SQL = (
    "WITH "
    + COUNTED_TASKS_CTE
    + """,
dated AS (
    SELECT project_id, CAST(create_date AS DATE) AS born, is_closed,
           coalesce(CAST(date_last_stage_update AS DATE), DATE '{as_of}') AS changed
    FROM counted WHERE CAST(create_date AS DATE) <= DATE '{as_of}'
),
aged AS (
    SELECT project_id, is_closed AND changed <= DATE '{as_of}' AS done,
           greatest(0, CASE WHEN is_closed AND changed <= DATE '{as_of}' THEN changed ELSE DATE '{as_of}' END - born) AS days
    FROM dated
),
steps AS (
    SELECT project_id, days, count(*) FILTER (done) AS finished,
           (SELECT count(*) FROM aged o WHERE o.project_id IS NOT DISTINCT FROM a.project_id AND o.days >= a.days) AS at_risk
    FROM aged a GROUP BY project_id, days HAVING count(*) FILTER (done) > 0
)
SELECT s.project_id, s.days, s.at_risk, s.finished,
       (SELECT product(1 - e.finished / e.at_risk) FROM steps e
        WHERE e.project_id IS NOT DISTINCT FROM s.project_id AND e.days <= s.days) AS open_share
FROM steps s"""
)
