"""Days on which the number of moves into a stage shifted to a new level."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskpulse.functions.periods import to_date
from taskpulse.operators.feed import task_log_dedup


def level_starts(moves: np.ndarray, penalty: float) -> list[int]:
    """First days of the periods into which daily ``moves`` divide at the least cost.

    A period of ``d`` days with ``m`` moves costs ``-m ln(m / d)``, which is
    least where every day fits the same average, and each further period costs
    ``penalty``. The best division up to a day extends the best one up to some
    earlier day.
    """
    total = np.concatenate([[0], np.cumsum(moves, dtype=np.float64)])
    best, begun = np.zeros(len(total)), np.zeros(len(total), np.int64)
    best[0] = -penalty
    for day in range(1, len(total)):
        inside, length = total[day] - total[:day], day - np.arange(day)
        cost = best[:day] + penalty - inside * np.log(np.where(inside > 0, inside / length, 1.0))
        begun[day] = np.argmin(cost)
        best[day] = cost[begun[day]]
    starts, day = [], len(moves)
    while day:
        day = int(begun[day])
        starts.append(day)
    return starts[::-1]


def flow_change_points(log: DataFrame, start: dt.date | str, end: dt.date | str, penalty: float) -> DataFrame:
    """Periods of steady flow into each stage from ``start`` to ``end``; each period after the first is a shift.

    Moves are counted per stage and day first, so the group that a stage's
    division works on has at most one row per day, however many tasks moved.
    """
    first, last = to_date(start), to_date(end)
    if first is None or last is None or first > last or penalty <= 0:
        raise ValueError("need start <= end and a penalty above 0")
    day = F.to_date("write_date")
    moved = F.col("op").isin("create", "write") & (F.col("date_last_stage_update") == F.col("write_date"))
    daily = (
        task_log_dedup(log.select("change_id", "op", "stage_id", "write_date", "date_last_stage_update"))
        .where(moved & day.between(F.lit(first), F.lit(last)))
        # As text, since pandas turns ids into floats where one is NULL.
        .groupBy(F.col("stage_id").cast("string").alias("stage_id"), F.datediff(day, F.lit(first)).alias("place"))
        .agg(F.count(F.lit(1)).alias("moves"))
    )
    days = (last - first).days + 1

    def divided(of_stage: pd.DataFrame) -> pd.DataFrame:
        moves = np.bincount(of_stage["place"], of_stage["moves"], days).astype(np.int64)
        starts = np.array(level_starts(moves, penalty))
        lengths = np.diff(np.append(starts, days))
        return pd.DataFrame(
            {
                "stage_id": of_stage["stage_id"].iloc[0],
                "first_place": starts,
                "days": lengths,
                "moves": np.add.reduceat(moves, starts),
            }
        )

    periods = daily.groupBy("stage_id").applyInPandas(divided, "stage_id string, first_place int, days int, moves bigint")
    first_day = F.date_add(F.lit(first), F.col("first_place"))
    return periods.select(
        F.col("stage_id").cast("bigint").alias("stage_id"),
        first_day.alias("first_day"),
        F.date_add(first_day, F.col("days") - 1).alias("last_day"),
        "moves",
        (F.col("moves") / F.col("days")).alias("moves_per_day"),
    )
