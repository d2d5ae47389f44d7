"""Keeping reports current while the task change feed arrives as a stream.

Spark's streaming state keeps the latest change of every task (by commit time,
so late and repeated changes don't matter). After each micro-batch the report
is counted over the task table with these changes applied, and what differs
from the stored report goes to its table as signed counts: only keys whose
counts changed get a row. Reading sums them, and a key whose counts have all
gone back to zero is no longer there.

Each micro-batch has its own partition, which a replay after a stop writes
again, so no change is lost or counted twice. The task table is read once for
each micro-batch: on a large table, choose a trigger interval to match.
Tables other than the feed are expected to stay as they are while a report is
kept; a new report date or rule starts a table of its own from the whole feed.

``stage_changes_per_day`` stores each micro-batch's stage moves and counts them
once per change id, so neither late nor repeated changes matter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taskpulse.functions.periods import ReportPeriods
from taskpulse.operators.counters import COUNTERS, GROUP_KEYS, status_counters
from taskpulse.operators.feed import merge_feed
from taskpulse.operators.numbering import with_dense_ids
from taskpulse.operators.stages import DEFAULT_RULE, ClosingRule, stage_table
from taskpulse.operators.tasks import active_tasks, counted_tasks
from taskpulse.plans.reports import numbered_lines, overview_order, with_logins
from taskpulse.sources.tables import DECLARED_COLUMNS, TaskTables

LOG_SCHEMA = ", ".join(f"{c} {t}" for c, t in DECLARED_COLUMNS["project_task_log"].items())


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a file as a glob."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None):
    """The change feed under ``path`` as a streaming DataFrame with declared types."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, path))


def has_batches(spark: SparkSession, path: str) -> bool:
    """Whether a micro-batch has been written under ``path``."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/batch_id=*/_SUCCESS")
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(files.globStatus(pattern))


def latest_changes(feed: DataFrame) -> DataFrame:
    """Each task's latest change as a feed row; of changes at one time, that with the greatest id."""
    values = F.struct(*[c for c in feed.columns if c != "task_id"])
    latest = feed.groupBy("task_id").agg(F.max_by(values, F.struct("write_date", "change_id")).alias("latest"))
    return latest.select("task_id", "latest.*")


@dataclass(frozen=True)
class KeptReport:
    """A report as counts per key, kept in the folder ``name``.

    ``count`` counts the tasks of the given tables: the keys, then bigint counts.
    """

    name: str
    keys: tuple[str, ...]
    counts: tuple[str, ...]
    count: Callable[[TaskTables], DataFrame]

    def summed(self, changes: DataFrame) -> DataFrame:
        """Signed counts added up per key, without keys that have none left."""
        totals = changes.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in self.counts])
        return totals.where(F.greatest(F.lit(0), *[F.abs(c) for c in self.counts]) > 0)

    def stored(self, spark: SparkSession, state_dir: str) -> DataFrame:
        """The signed counts of all micro-batches so far, with their ``batch_id``."""
        columns = ", ".join(f"{c} bigint" for c in (*self.keys, *self.counts))
        return spark.read.schema(f"{columns}, batch_id bigint").parquet(f"{state_dir}/{self.name}/changes")


def kept_lines(periods: ReportPeriods, rule: ClosingRule = DEFAULT_RULE) -> KeptReport:
    """The status counters per owner, project and company."""
    settings = hashlib.sha256(repr((periods, rule)).encode()).hexdigest()[:12]

    def count(tables: TaskTables) -> DataFrame:
        return status_counters(counted_tasks(tables, rule), periods)

    return KeptReport(f"status_lines-{periods.as_of}-{settings}", GROUP_KEYS, COUNTERS, count)


def kept_stage_owners() -> KeptReport:
    """Active tasks per stage and owner, from which the overview follows."""

    def count(tables: TaskTables) -> DataFrame:
        pairs = active_tasks(tables.tasks).groupBy("stage_id", "user_id")
        return pairs.agg(F.count(F.lit(1)).alias("tasks"))

    return KeptReport("stage_owners", ("stage_id", "user_id"), ("tasks",), count)


def follow_feed(
    tables: TaskTables,
    feed_path: str,
    state_dir: str,
    report: KeptReport,
    max_files_per_trigger: int | None = None,
    trigger: dict[str, object] | None = None,
) -> StreamingQuery:
    """Start keeping ``report`` current under ``state_dir`` as files arrive in ``feed_path``.

    ``trigger`` holds the arguments of Spark's ``trigger``; without it, the query
    ends when all files that are there now have been read.
    """
    spark = tables.tasks.sparkSession

    def store(latest: DataFrame, batch_id: int) -> None:
        # Merging reads the changes several times, the state should be read once.
        latest.write.mode("overwrite").parquet(f"{state_dir}/{report.name}/latest")
        changes = spark.read.schema(latest.schema).parquet(f"{state_dir}/{report.name}/latest")
        now = report.count(tables.with_tasks(merge_feed(tables.task_rows, changes)))
        if batch_id:
            before = report.stored(spark, state_dir).where(F.col("batch_id") < batch_id)
            now = now.unionByName(before.select(*report.keys, *[(-F.col(c)).alias(c) for c in report.counts]))
        target = f"{state_dir}/{report.name}/changes/batch_id={batch_id}"
        report.summed(now).write.mode("overwrite").parquet(target)

    writer = latest_changes(read_feed_stream(spark, feed_path, max_files_per_trigger)).writeStream
    return (
        writer.outputMode("complete")
        .foreachBatch(store)
        .option("checkpointLocation", f"{state_dir}/{report.name}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def current_report(tables: TaskTables, state_dir: str, report: KeptReport) -> DataFrame:
    """The report after all micro-batches so far; before the first, that of the tables as they are."""
    spark = tables.tasks.sparkSession
    if not has_batches(spark, f"{state_dir}/{report.name}/changes"):
        return report.count(tables)
    return report.summed(report.stored(spark, state_dir))


def status_lines_merge(
    tables: TaskTables,
    feed_path: str,
    state_dir: str,
    periods: ReportPeriods,
    rule: ClosingRule = DEFAULT_RULE,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Bring the stored lines up to date with the feed and return them by their keys."""
    report = kept_lines(periods, rule)
    follow_feed(tables, feed_path, state_dir, report, max_files_per_trigger).awaitTermination()
    return current_report(tables, state_dir, report)


def status_lines_stream(
    tables: TaskTables,
    feed_path: str,
    state_dir: str,
    periods: ReportPeriods,
    rule: ClosingRule = DEFAULT_RULE,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Bring the stored lines up to date with the feed and return them with ids."""
    return numbered_lines(status_lines_merge(tables, feed_path, state_dir, periods, rule, max_files_per_trigger))


def status_overview_stream(
    tables: TaskTables, feed_path: str, state_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Bring the stored owners of each stage up to date with the feed and return the overview."""
    report = kept_stage_owners()
    follow_feed(tables, feed_path, state_dir, report, max_files_per_trigger).awaitTermination()
    pairs = current_report(tables, state_dir, report).select("stage_id", "user_id")
    rows = with_logins(pairs.join(stage_table(tables), "stage_id"), tables).select(
        "stage_id", F.col("stage_name").alias("name"), "sequence", "user_id", "login"
    )
    return with_dense_ids(rows, overview_order()).select("id", "stage_id", "name", "user_id", "login")


def stage_moves(feed: DataFrame) -> DataFrame:
    """Changes that moved a task's stage: change id, commit day and target stage."""
    moves = feed.where(
        F.col("op").isin("create", "write")
        & (F.col("date_last_stage_update") == F.col("write_date"))
    )
    return moves.select("change_id", F.to_date("write_date").alias("day"), "stage_id")


def stage_changes_per_day(
    spark: SparkSession,
    feed_path: str,
    state_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Daily stage moves per target stage over the whole feed, in whatever order it arrives.

    Each micro-batch stores its moves; a replayed batch rewrites its own. Copies
    of a change, which may come in different batches, count once.
    """
    base = state_dir.rstrip("/")
    out = f"{base}/stage_moves"

    def each_batch(changes: DataFrame, batch_id: int) -> None:
        rows = stage_moves(changes).dropDuplicates(["change_id"])
        rows.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    query = (
        read_feed_stream(spark, feed_path, max_files_per_trigger)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not has_batches(spark, out):
        return spark.createDataFrame([], "day date, stage_id bigint, moves bigint")
    moves = spark.read.parquet(out).dropDuplicates(["change_id"])
    return moves.groupBy("day", "stage_id").agg(F.count(F.lit(1)).alias("moves"))
