"""The task change feed: de-duplication, latest changes and merging into the task table.

Each task id has *versions*: its ``project_task`` row (time = its
``write_date``) and every distinct change of ``project_task_log`` (time = the
change's ``write_date``). The winning version is the latest; at equal time a
change beats the stored row, a greater ``change_id`` beats another change,
and a stored row without a time loses to any change.

That rule is a maximum over a version key, so a task's latest change is a
``max_by`` aggregation. ``max_by`` aggregates partially on the map side, so
a task that changed thousands of times costs one row per map task in the
shuffle, and applying the same change twice (a repeated delivery, a replayed
micro-batch) cannot change the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskpulse.operators.joins import broadcast_if, row_count_at_most
from taskpulse.operators.numbering import with_dense_ids
from taskpulse.sources.tables import TaskTables

# Columns a version carries from the task table or a change.
VALUE_COLUMNS = (
    "name",
    "user_id",
    "project_id",
    "company_id",
    "stage_id",
    "active",
    "date_deadline",
    "date_last_stage_update",
)
TASK_COLUMNS = ("id", *VALUE_COLUMNS, "create_date", "write_date")

# Up to this many touched task ids with their times (32 MB) are broadcast to
# the task table; beyond it Spark joins the same rows by a shuffle.
TOUCHED_BROADCAST_ROWS = 2_000_000

_EARLIEST = dt.datetime(1, 1, 1)
_NO_CHANGE = -(2**63)


def task_log_dedup(log: DataFrame, *alike: str) -> DataFrame:
    """One row per change_id; repeated deliveries are identical, so any copy serves.

    Copies agree in the columns ``alike`` too. Naming these keeps them in the
    shuffle for every use of the result, so that Spark can reuse one shuffle.
    """
    return log.dropDuplicates(["change_id", *alike])


def version_key(time: Column, is_change: Column, change_id: Column) -> Column:
    """Orderable key of a version: has a time, time, change over row, change id."""
    return F.struct(
        time.isNotNull().alias("has_time"),
        F.coalesce(time, F.lit(_EARLIEST).cast("timestamp_ntz")).alias("time"),
        is_change.alias("is_change"),
        F.coalesce(change_id, F.lit(_NO_CHANGE).cast("bigint")).alias("change_id"),
    )


def task_latest_change(log: DataFrame) -> DataFrame:
    """Per task, the change with the latest write_date (ties: greater change_id)."""
    key = F.struct("write_date", "change_id")
    payload = F.struct("change_id", "op", "write_date")
    latest = log.groupBy("task_id").agg(F.max_by(payload, key).alias("c"))
    return latest.select("task_id", "c.change_id", "c.op", "c.write_date")


def row_versions(tasks: DataFrame) -> DataFrame:
    """Stored task rows as versions (op 'row', no change id)."""
    return _with_key(
        tasks.select(
            "id",
            F.lit("row").alias("op"),
            *VALUE_COLUMNS,
            F.col("write_date").alias("time"),
            F.lit(None).cast("bigint").alias("change_id"),
            "create_date",
            F.lit(None).cast("timestamp_ntz").alias("first_change"),
        )
    )


def change_versions(log: DataFrame) -> DataFrame:
    """Feed changes as versions; ``first_change`` is the change's own time."""
    return _with_key(
        log.select(
            F.col("task_id").alias("id"),
            "op",
            *VALUE_COLUMNS,
            F.col("write_date").alias("time"),
            "change_id",
            F.lit(None).cast("timestamp_ntz").alias("create_date"),
            F.col("write_date").alias("first_change"),
        )
    )


def _with_key(versions: DataFrame) -> DataFrame:
    return versions.withColumn(
        "key", version_key(F.col("time"), F.col("op") != "row", F.col("change_id"))
    )


def task_versions(tasks: DataFrame, log: DataFrame) -> DataFrame:
    """Stored rows and changes as one table of versions.

    Columns: id, op ('row' for a stored row), the value columns, time,
    change_id (NULL for a stored row), create_date (stored rows only),
    first_change (earliest change time the version stands for) and key.
    """
    return row_versions(tasks).unionByName(change_versions(log))


def winning_versions(versions: DataFrame) -> DataFrame:
    """Per task id the winning version, with the task's create_date.

    create_date is the stored row's when the task has one, else the earliest
    time among its changes.
    """
    payload = F.struct("op", *VALUE_COLUMNS, "time")
    is_row = F.col("op") == "row"
    won = versions.groupBy("id").agg(
        F.max_by(payload, "key").alias("w"),
        F.max(is_row).alias("_has_row"),
        F.max(F.when(is_row, F.col("create_date"))).alias("_row_created"),
        F.min("first_change").alias("_first_change"),
    )
    return won.select(
        "id",
        F.col("w.op").alias("op"),
        *[F.col(f"w.{c}").alias(c) for c in VALUE_COLUMNS],
        F.when(F.col("_has_row"), F.col("_row_created"))
        .otherwise(F.col("_first_change"))
        .alias("create_date"),
        F.col("w.time").alias("write_date"),
    )


def touched_rows(tasks: DataFrame, changed: DataFrame) -> DataFrame:
    """The stored rows whose id occurs in ``changed`` (one row per id)."""
    ids = changed.select("id")
    ids = broadcast_if(ids, row_count_at_most(ids, TOUCHED_BROADCAST_ROWS))
    return tasks.join(ids, "id", "left_semi")


def merge_feed(tasks: DataFrame, log: DataFrame, before: Column | None = None) -> DataFrame:
    """The live task table after the feed's changes (only versions ``before`` a time, if given).

    The feed is reduced to the latest change of each task. Stored rows that no
    change beats stay as they are; of the changes that beat their task's row,
    or have none, all but the unlinks join them. Stored values are never
    aggregated: only ``id`` and two times of the touched rows are compared.
    """
    rows, changes = tasks, change_versions(log)
    if before is not None:
        rows, changes = rows.where(F.col("write_date") < before), changes.where(F.col("time") < before)
    times = changes.groupBy("id").agg(F.max("time").alias("changed_at"))
    times = broadcast_if(times, row_count_at_most(times, TOUCHED_BROADCAST_ROWS))
    beaten = (rows["id"] == times["id"]) & (
        rows["write_date"].isNull() | (rows["write_date"] <= times["changed_at"])
    )
    kept = rows.join(times, beaten, "left_anti").select(*TASK_COLUMNS)

    stored = rows.join(times, "id", "left_semi").select(
        "id",
        F.col("write_date").alias("stored_at"),
        F.col("create_date").alias("stored_create_date"),
        F.lit(True).alias("is_stored"),
    )
    won = winning_versions(changes).join(stored, "id", "left")
    won = won.where(F.col("stored_at").isNull() | (F.col("stored_at") <= F.col("write_date")))
    created = F.when(F.col("is_stored"), F.col("stored_create_date")).otherwise(F.col("create_date"))
    changed = won.where(F.col("op") != "unlink").withColumn("create_date", created)
    return kept.unionByName(changed.select(*TASK_COLUMNS))


def live_versions(versions: DataFrame) -> DataFrame:
    """Tasks whose winning version is not an unlink, as task rows."""
    won = winning_versions(versions)
    return won.where(F.col("op") != "unlink").select(*TASK_COLUMNS)


def task_snapshot_upsert(tasks: DataFrame, log: DataFrame) -> DataFrame:
    """The task table after applying the feed: created, updated, unlinked tasks.

    Repeats, late arrivals and arrival order do not change the result.
    """
    return merge_feed(tasks, log)


def write_task_table(tasks: DataFrame, path: str) -> None:
    """Store a merged task table as Parquet in a new folder ``path``.

    The merge is a pure function of the stored rows and the feed, so a rerun
    or a restart after a stop writes the same table (into a folder of its own).
    """
    tasks.write.mode("errorifexists").parquet(path)


def task_deletions(tasks: DataFrame, log: DataFrame) -> DataFrame:
    """Tasks whose latest version is an unlink, with the time of removal."""
    removed = task_latest_change(log).where(F.col("op") == "unlink").select(
        F.col("task_id").alias("id"), F.col("write_date").alias("deleted_at")
    )
    stored = touched_rows(tasks.select("id", "write_date"), removed)
    newer = (removed["id"] == stored["id"]) & (stored["write_date"] > removed["deleted_at"])
    return removed.join(stored, newer, "left_anti")


def tasks_as_of(tasks: DataFrame, log: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The task table as it stood at the end of ``as_of`` (before next day 00:00).

    Only versions strictly before that instant count; a task with none, or
    whose latest such version is an unlink, did not exist then.
    """
    day = dt.date.fromisoformat(str(as_of)) if not isinstance(as_of, dt.date) else as_of
    cutoff = F.lit(dt.datetime.combine(day + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
    return merge_feed(tasks, log, before=cutoff)


def merged_tables(tables: TaskTables) -> TaskTables:
    """The same tables with project_task replaced by the feed-merged task table."""
    return tables.with_tasks(task_snapshot_upsert(tables.task_rows, tables.task_log))


def stage_moves(log: DataFrame) -> DataFrame:
    """Distinct changes that moved a task's stage (created or written with the
    stage-change time equal to the commit time) or removed the task."""
    distinct = task_log_dedup(
        log.select(
            "change_id",
            "task_id",
            "op",
            "write_date",
            "stage_id",
            "project_id",
            "date_last_stage_update",
        )
    )
    return distinct.where(
        (F.col("op") == "unlink")
        | F.col("op").isin("create", "write")
        & (F.col("date_last_stage_update") == F.col("write_date"))
    ).select("change_id", "task_id", "op", "write_date", "stage_id", "project_id")


def stage_stays(log: DataFrame) -> DataFrame:
    """Each stay in a stage between two consecutive stage moves of a task.

    Each stay also names the stage moved to next and that move's project.
    Moves are numbered 1..n in (task, commit time, change id) order by the
    distributed dense numbering, whose range partitioning splits even a task
    with a huge share of all moves; each move then meets the next number in an
    equi-join on unique ids. Pairs of one task give a stay in the earlier
    move's stage, lasting until the later move. A task that was removed in
    between starts afresh, so its last stay before that isn't complete. No
    window groups a task's moves in one partition.
    """
    order = [F.asc("task_id"), F.asc("write_date"), F.asc("change_id")]
    numbered = with_dense_ids(stage_moves(log), order, id_col="seq")
    following = numbered.select(
        (F.col("seq") - 1).alias("seq"),
        F.col("task_id").alias("next_task"),
        F.col("op").alias("next_op"),
        F.col("write_date").alias("left_at"),
        F.col("stage_id").alias("next_stage_id"),
        F.col("project_id").alias("next_project_id"),
    )
    pairs = numbered.join(following, "seq").where(
        (F.col("task_id") == F.col("next_task"))
        & (F.col("op") != "unlink")
        & (F.col("next_op") != "unlink")
    )
    return pairs.select(
        "task_id",
        "stage_id",
        F.col("write_date").alias("entered_at"),
        "left_at",
        lag_micros(F.col("write_date"), F.col("left_at")).alias("stay_us"),
        "next_stage_id",
        "next_project_id",
    )


def deadline_moves(log: DataFrame) -> DataFrame:
    """Consecutive created or written changes of each task whose deadline moved later.

    Changes are paired with the next change of the same task the way stage
    stays are (distributed numbering in (task, commit time, change id) order,
    then an equi-join on consecutive numbers), so no task's changes are
    gathered in one partition. An unlink carries no deadline, so changes before
    and after it are never compared.
    """
    changes = task_log_dedup(
        log.select("change_id", "task_id", "op", "write_date", "project_id", "date_deadline")
    )
    order = [F.asc("task_id"), F.asc("write_date"), F.asc("change_id")]
    numbered = with_dense_ids(changes.drop("op"), order, id_col="seq")
    following = numbered.select(
        (F.col("seq") - 1).alias("seq"),
        F.col("task_id").alias("next_task"),
        F.col("write_date").alias("moved_at"),
        F.col("project_id").alias("next_project_id"),
        F.col("date_deadline").alias("new_deadline"),
    )
    pairs = numbered.join(following, "seq").where(F.col("task_id") == F.col("next_task"))
    return pairs.where(F.col("new_deadline") > F.col("date_deadline")).select(
        "task_id",
        F.col("next_project_id").alias("project_id"),
        "moved_at",
        F.col("date_deadline").alias("old_deadline"),
        "new_deadline",
        F.datediff("new_deadline", "date_deadline").cast("bigint").alias("days"),
    )


def lag_micros(earlier: Column, later: Column) -> Column:
    """Microseconds from ``earlier`` to ``later`` (TIMESTAMP_NTZ, no zone shift)."""
    return F.timestamp_diff("MICROSECOND", earlier, later).cast("bigint")


def feed_lateness_by_day(log: DataFrame, threshold: dt.timedelta) -> DataFrame:
    """Per commit day: distinct changes, how many arrived later than ``threshold``,
    and the largest arrival lag in microseconds."""
    limit_us = int(threshold / dt.timedelta(microseconds=1))
    lag = lag_micros(F.col("write_date"), F.col("received_at"))
    distinct = task_log_dedup(log.select("change_id", "write_date", "received_at"))
    return distinct.groupBy(F.to_date("write_date").alias("day")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(lag > limit_us).alias("late_changes"),
        F.max(lag).alias("max_lag_us"),
    )


# --- SQL statements of the same results, for tests ---------------------------

TASK_LOG_DEDUP_SQL = "SELECT DISTINCT * FROM project_task_log"

TASK_LATEST_CHANGE_SQL = """
SELECT task_id, change_id, op, write_date FROM (SELECT DISTINCT * FROM project_task_log)
QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY write_date DESC, change_id DESC) = 1"""

# Versions ranked per task: latest time, change over row, greater change id.
RANKED_VERSIONS_CTE = """
versions AS (
    SELECT id, 'row' AS op, name, user_id, project_id, company_id, stage_id, active,
           date_deadline, date_last_stage_update, write_date AS time, NULL::BIGINT AS change_id,
           0 AS is_change
    FROM project_task {row_filter}
    UNION ALL
    SELECT task_id, op, name, user_id, project_id, company_id, stage_id, active,
           date_deadline, date_last_stage_update, write_date, change_id, 1
    FROM (SELECT DISTINCT * FROM project_task_log) {change_filter}
),
winners AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY time DESC NULLS LAST, is_change DESC,
                               change_id DESC NULLS LAST) = 1
),
created AS (
    SELECT v.id, coalesce(
        (SELECT any_value(t.create_date) FROM project_task t WHERE t.id = v.id),
        min(v.time) FILTER (WHERE v.is_change = 1)) AS create_date,
        bool_or(v.is_change = 0) AS has_row
    FROM versions v GROUP BY v.id
),
merged AS (
    SELECT w.id, w.name, w.user_id, w.project_id, w.company_id, w.stage_id, w.active,
           w.date_deadline, w.date_last_stage_update,
           CASE WHEN c.has_row THEN (SELECT any_value(t.create_date) FROM project_task t
                                     WHERE t.id = w.id)
                ELSE c.create_date END AS create_date,
           w.time AS write_date
    FROM winners w JOIN created c ON c.id = w.id
    WHERE w.op <> 'unlink'
)"""

TASK_SNAPSHOT_UPSERT_SQL = (
    "WITH "
    + RANKED_VERSIONS_CTE.replace("{row_filter}", "").replace("{change_filter}", "")
    + "\nSELECT * FROM merged"
)

TASK_DELETIONS_SQL = (
    "WITH "
    + RANKED_VERSIONS_CTE.replace("{row_filter}", "").replace("{change_filter}", "")
    + "\nSELECT id, time AS deleted_at FROM winners WHERE op = 'unlink'"
)

FEED_LATENESS_BY_DAY_SQL = """
SELECT CAST(write_date AS DATE) AS day, count(*) AS changes,
       count(*) FILTER (WHERE date_diff('microsecond', write_date, received_at) > {late_after_us})
           AS late_changes,
       max(date_diff('microsecond', write_date, received_at)) AS max_lag_us
FROM (SELECT DISTINCT change_id, write_date, received_at FROM project_task_log)
GROUP BY CAST(write_date AS DATE)"""

STAGE_CHANGES_PER_DAY_SQL = """
SELECT CAST(write_date AS DATE) AS day, stage_id, count(*) AS moves
FROM (SELECT DISTINCT * FROM project_task_log)
WHERE op IN ('create', 'write') AND date_last_stage_update = write_date
GROUP BY CAST(write_date AS DATE), stage_id"""

STAGE_STAYS_SQL = """
WITH moves AS (
    SELECT DISTINCT change_id, task_id, op, write_date, stage_id, project_id FROM project_task_log
    WHERE op = 'unlink' OR op IN ('create', 'write') AND date_last_stage_update = write_date
),
paired AS (
    SELECT task_id, op, stage_id, write_date,
           lead(op) OVER w AS next_op,
           lead(write_date) OVER w AS left_at,
           lead(stage_id) OVER w AS next_stage_id,
           lead(project_id) OVER w AS next_project_id
    FROM moves
    WINDOW w AS (PARTITION BY task_id ORDER BY write_date, change_id)
)
SELECT task_id, stage_id, write_date AS entered_at, left_at,
       date_diff('microsecond', write_date, left_at) AS stay_us, next_stage_id, next_project_id
FROM paired WHERE op <> 'unlink' AND next_op <> 'unlink'"""

DEADLINE_MOVES_SQL = """
WITH changes AS (
    SELECT DISTINCT change_id, task_id, write_date, project_id, date_deadline
    FROM project_task_log
),
paired AS (
    SELECT task_id, date_deadline AS old_deadline,
           lead(write_date) OVER w AS moved_at,
           lead(project_id) OVER w AS project_id,
           lead(date_deadline) OVER w AS new_deadline,
           lead(task_id) OVER w AS next_task
    FROM changes
    WINDOW w AS (PARTITION BY task_id ORDER BY write_date, change_id)
)
SELECT task_id, project_id, moved_at, old_deadline, new_deadline,
       CAST(new_deadline - old_deadline AS BIGINT) AS days
FROM paired WHERE next_task IS NOT NULL AND new_deadline > old_deadline"""
