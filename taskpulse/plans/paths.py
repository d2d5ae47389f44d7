"""The ways that tasks take through the stages."""

from __future__ import annotations

import numpy as np
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskpulse.operators.feed import lag_micros, task_log_dedup
from taskpulse.operators.numbering import stored_once, with_dense_ids
from taskpulse.operators.stages import DEFAULT_RULE, ClosingRule, closure_lookup
from taskpulse.sources.tables import TaskTables

_DAY_US = 24 * 60 * 60 * 1_000_000
#: Stages up to which the days to done are solved for together; a workflow has tens.
MAX_STAGES = 5_000


def known_stage_moves(tables: TaskTables, rule: ClosingRule = DEFAULT_RULE) -> DataFrame:
    """Distinct changes that moved a task into a known stage, with the stage's closed flag."""
    columns = ["change_id", "task_id", "op", "write_date", "stage_id", "date_last_stage_update"]
    moves = task_log_dedup(tables.task_log.select(columns)).where(
        F.col("op").isin("create", "write") & (F.col("date_last_stage_update") == F.col("write_date"))
    )
    stages = closure_lookup(tables, rule).select("stage_id", "is_closed")
    return moves.join(stages, "stage_id").select("task_id", "write_date", "change_id", "stage_id", "is_closed")


def stage_path_patterns(tables: TaskTables, min_tasks: int) -> DataFrame:
    """Sequences of stages that at least ``min_tasks`` tasks pass through in this order, with other stages between or not.

    A task's path is all its stage moves in time. Patterns of every length are
    found (PrefixSpan), each counted once per task.
    """
    if min_tasks < 1:
        raise ValueError("min_tasks must be at least 1")
    step = F.struct("write_date", "change_id", "stage_id")
    paths = known_stage_moves(tables).groupBy("task_id").agg(F.sort_array(F.collect_list(step)).alias("moves"))
    # The miner wants each step as a set, here of one stage.
    steps = F.transform("moves", lambda m: F.array(m["stage_id"]))
    sequences = stored_once(paths.select(steps.alias("sequence")), "stage-paths")
    number, longest = sequences.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("sequence")), F.lit(1))).first()
    # Halfway to the next lower count, so that rounding can't raise the limit.
    least = (min_tasks - 0.5) / max(number, min_tasks)
    miner = PrefixSpan(minSupport=least, maxPatternLength=longest)
    found = miner.findFrequentSequentialPatterns(sequences)
    return found.where(F.col("freq") >= min_tasks).select(F.flatten("sequence").alias("stages"), F.col("freq").alias("tasks"))


def _solved(steps: list[tuple[int, int, bool, int, float]]) -> list[tuple[int, int, float, float]]:
    """Stays, mean length and expected days to done per open stage.

    ``steps`` has, per open stage and the stage that follows, whether that one
    is closed, the number of stays and their days in all.
    """
    # Keep what leads to a closed stage, directly or through stages already kept.
    ends = {stage for stage, _, closed, _, _ in steps if closed}
    grown = True
    while grown:
        more = {stage for stage, following, _, _, _ in steps if following in ends} - ends
        grown = bool(more)
        ends |= more
    steps = [s for s in steps if s[2] or s[1] in ends]
    place = {stage: k for k, stage in enumerate(sorted({s[0] for s in steps}))}
    stays, days = np.zeros(len(place)), np.zeros(len(place))
    moves = np.zeros((len(place), len(place)))
    for stage, following, closed, number, length in steps:
        k = place[stage]
        stays[k] += number
        days[k] += length
        if not closed:
            moves[k, place[following]] += number
    mean = days / stays
    to_done = np.linalg.solve(np.eye(len(place)) - moves / stays[:, None], mean)
    return [(stage, int(stays[k]), float(mean[k]), float(to_done[k])) for stage, k in place.items()]


def days_to_done_by_stage(tables: TaskTables, rule: ClosingRule = DEFAULT_RULE) -> DataFrame:
    """Expected days until a task in each open stage is done, detours and returns included.

    Stays between consecutive moves are summed per pair of stages with Spark;
    only these sums, at most one per pair of stages, are solved for together
    (the expected time to absorption of a Markov chain). Moves are paired by
    their place in the order of all moves, so a task that moved very often is
    spread over partitions. Stays that end where
    no way to a closed stage is known are left out.
    """
    order = [F.asc("task_id"), F.asc("write_date"), F.asc("change_id")]
    moves = with_dense_ids(known_stage_moves(tables, rule), order, id_col="seq")
    following = moves.select(
        (F.col("seq") - 1).alias("seq"),
        F.col("task_id").alias("next_task"),
        F.col("stage_id").alias("next_stage"),
        F.col("is_closed").alias("next_closed"),
        F.col("write_date").alias("left_at"),
    )
    sums = (
        moves.where(~F.col("is_closed"))
        .join(following, "seq")
        .where("task_id = next_task")
        .groupBy("stage_id", "next_stage", "next_closed")
        .agg(F.count(F.lit(1)).alias("stays"), (F.sum(lag_micros(F.col("write_date"), F.col("left_at"))) / _DAY_US).alias("days"))
    )
    if tables.stages.count() > MAX_STAGES:
        raise ValueError(f"more than {MAX_STAGES} stages")
    rows = _solved([tuple(r) for r in sums.collect()])
    return tables.stages.sparkSession.createDataFrame(
        rows, "stage_id bigint, stays bigint, stay_days double, days_to_done double"
    )
