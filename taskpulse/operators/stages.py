"""Workflow stages: which stages close tasks, and how projects use stages.

A stage is *closed* when some link of ``project_task_type_rel`` ties it to a
project that exists **and** the stage matches the closing rule (its id is one
of the closing ids, or its sequence reaches the closing sequence). The set is
global: a stage that one existing project links is closed for the tasks of
every project. A stage that matches the rule but that no existing project
links stays open.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskpulse.operators.joins import BROADCAST_ROW_LIMIT, broadcast_if, row_count_at_most
from taskpulse.sources.tables import TaskTables

# Stage ids that always close tasks, and the sequence from which any linked
# stage closes tasks: the default closing rule of the status report.
CLOSED_STAGE_IDS = (7, 8)
CLOSED_MIN_SEQUENCE = 100


@dataclass(frozen=True)
class ClosingRule:
    """Which stages close tasks, once linked to an existing project."""

    stage_ids: tuple[int, ...] = CLOSED_STAGE_IDS
    min_sequence: int = CLOSED_MIN_SEQUENCE

    def matches(self, stage_id: Column, sequence: Column) -> Column:
        by_id = stage_id.isin(list(self.stage_ids)) if self.stage_ids else F.lit(False)
        return F.coalesce(by_id | (sequence >= self.min_sequence), F.lit(False))


DEFAULT_RULE = ClosingRule()

_FITS_KEY = "_stage_table_fits_broadcast"


def stages_fit_broadcast(tables: TaskTables) -> bool:
    """Whether the stage table is small enough to broadcast (checked once)."""
    if _FITS_KEY not in tables.memo:
        tables.memo[_FITS_KEY] = row_count_at_most(tables.stages, BROADCAST_ROW_LIMIT)
    return bool(tables.memo[_FITS_KEY])


def stage_table(tables: TaskTables) -> DataFrame:
    """Stages as (stage_id, stage_name, sequence), broadcast when checked small."""
    stages = tables.stages.select(
        F.col("id").alias("stage_id"), F.col("name").alias("stage_name"), "sequence"
    )
    return broadcast_if(stages, stages_fit_broadcast(tables))


def existing_project_links(tables: TaskTables) -> DataFrame:
    """Links whose project exists (type_id, project_id)."""
    projects = tables.projects.select(F.col("id").alias("project_id"))
    return tables.stage_links.join(projects, "project_id", "left_semi")


def stage_project_links(tables: TaskTables) -> DataFrame:
    """Links whose stage and project both exist, with the stage's sequence."""
    stages = stage_table(tables).select(F.col("stage_id").alias("type_id"), "sequence")
    return existing_project_links(tables).join(stages, "type_id").select(
        "project_id", "type_id", "sequence"
    )


def closing_stage_links(tables: TaskTables, rule: ClosingRule = DEFAULT_RULE) -> DataFrame:
    """Resolved links whose stage matches the closing rule."""
    closing = stage_table(tables).where(rule.matches(F.col("stage_id"), F.col("sequence")))
    closing = closing.select(F.col("stage_id").alias("type_id"), "sequence")
    return existing_project_links(tables).join(closing, "type_id").select(
        "type_id", "project_id", "sequence"
    )


def closed_stages(tables: TaskTables, rule: ClosingRule = DEFAULT_RULE) -> DataFrame:
    """The global set of closed stage ids, each once."""
    return closing_stage_links(tables, rule).select(F.col("type_id").alias("stage_id")).distinct()


def stage_closure_flags(tables: TaskTables, rule: ClosingRule = DEFAULT_RULE) -> DataFrame:
    """Every stage with ``is_closed``: (stage_id, name, sequence, is_closed)."""
    closed = closed_stages(tables, rule).withColumn("_closed", F.lit(True))
    stages = tables.stages.select(F.col("id").alias("stage_id"), "name", "sequence")
    return stages.join(closed, "stage_id", "left").select(
        "stage_id", "name", "sequence", F.coalesce("_closed", F.lit(False)).alias("is_closed")
    )


def closure_lookup(tables: TaskTables, rule: ClosingRule = DEFAULT_RULE) -> DataFrame:
    """(stage_id, stage_name, sequence, is_closed) for joining to tasks.

    One row per stage, so it is as small as the stage table and is broadcast
    under the same check.
    """
    flags = stage_closure_flags(tables, rule).withColumnRenamed("name", "stage_name")
    return broadcast_if(flags, stages_fit_broadcast(tables))


def stage_rank(tables: TaskTables) -> DataFrame:
    """Each project's stages ranked from last to first.

    ``rn`` orders by sequence descending with NULL first, then by stage id.
    The window is partitioned by project, and a project holds at most as many
    rows as there are stages.
    """
    w = Window.partitionBy("project_id").orderBy(F.desc_nulls_first("sequence"), F.asc("type_id"))
    return stage_project_links(tables).select(
        "project_id", "type_id", "sequence", F.row_number().over(w).cast("bigint").alias("rn")
    )


# --- SQL statements of the same results, for tests ---------------------------

STAGE_PROJECT_LINKS_SQL = """
SELECT r.project_id, r.type_id, s.sequence
FROM project_task_type_rel r
JOIN project_project p ON p.id = r.project_id
JOIN project_task_type s ON s.id = r.type_id"""

CLOSING_STAGE_LINKS_SQL = """
SELECT r.type_id, r.project_id, s.sequence
FROM project_task_type_rel r
JOIN project_project p ON p.id = r.project_id
JOIN project_task_type s ON s.id = r.type_id
WHERE r.type_id IN (7, 8) OR s.sequence >= 100"""

CLOSED_STAGES_SQL = "SELECT DISTINCT type_id AS stage_id FROM (" + CLOSING_STAGE_LINKS_SQL + ")"

STAGE_CLOSURE_FLAGS_SQL = (
    "SELECT id AS stage_id, name, sequence, id IN ("
    + CLOSED_STAGES_SQL
    + ") AS is_closed FROM project_task_type"
)

STAGE_RANK_SQL = (
    "SELECT project_id, type_id, sequence, CAST(row_number() OVER (PARTITION BY project_id"
    " ORDER BY sequence DESC NULLS FIRST, type_id) AS BIGINT) AS rn FROM ("
    + STAGE_PROJECT_LINKS_SQL
    + ")"
)
