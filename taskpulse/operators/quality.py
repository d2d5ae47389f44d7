"""Reference checks between the task tables, and setting aside dangling tasks.

Each source table is scanned once for all of its references: every row is
turned into (reference, value) pairs, which a two-phase aggregation reduces
to distinct values with row counts (collapsing a heavy value such as the
shared support login on the map side). Only those distinct values meet the
target ids, tagged by reference, in one join; where the distinct values are
few, adaptive execution turns it into a broadcast once their size is known.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskpulse.operators.joins import BROADCAST_ROW_LIMIT, broadcast_if, row_count_at_most
from taskpulse.operators.numbering import require_checkpoint_dir
from taskpulse.sources.tables import TaskTables

# Every reference between the tables: (table, column, target table).
REFERENCES = (
    ("project_task", "user_id", "res_users"),
    ("project_task", "project_id", "project_project"),
    ("project_task", "company_id", "res_company"),
    ("project_task", "stage_id", "project_task_type"),
    ("project_task_type_rel", "type_id", "project_task_type"),
    ("project_task_type_rel", "project_id", "project_project"),
    ("project_project", "analytic_account_id", "account_analytic_account"),
    ("res_users", "partner_id", "res_partner"),
)

# The task columns a quarantine checks, with their target and flag name.
TASK_REFERENCES = (
    ("stage_id", "project_task_type", "bad_stage"),
    ("user_id", "res_users", "bad_user"),
    ("project_id", "project_project", "bad_project"),
    ("company_id", "res_company", "bad_company"),
)


def _ref_name(table: str, column: str) -> str:
    return f"{table}.{column}"


def _pairs(tables: TaskTables, table: str, columns: list[str], keep: list[str] | None = None):
    """One row per (row, reference) of ``table``: ref name and value (plus ``keep``)."""
    keep = keep or []
    src = tables.table(table, [*keep, *columns])
    pair = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(_ref_name(table, c)).alias("ref"), F.col(c).cast("bigint").alias("value")
                )
                for c in columns
            ]
        )
    ).alias("p")
    return src.select(*keep, pair).select(*keep, "p.ref", "p.value")


def _target_ids(tables: TaskTables, refs: list[tuple[str, str, str]]) -> DataFrame:
    """The ids each reference may point to, tagged with the reference name."""
    parts = [
        tables.table(target, ["id"]).select(
            F.lit(_ref_name(table, column)).alias("ref"), F.col("id").alias("value")
        )
        for table, column, target in refs
    ]
    return reduce(DataFrame.unionByName, parts)


def _value_counts(tables: TaskTables, refs) -> DataFrame:
    """(ref, value, rows): distinct values of every reference, one scan per table."""
    by_table: dict[str, list[str]] = {}
    for table, column, _ in refs:
        by_table.setdefault(table, []).append(column)
    parts = [
        _pairs(tables, table, columns).groupBy("ref", "value").agg(F.count(F.lit(1)).alias("rows"))
        for table, columns in by_table.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def dangling_pairs(tables: TaskTables, refs) -> DataFrame:
    """(ref, value, rows) for non-NULL values that match no target id."""
    counts = _value_counts(tables, refs).where(F.col("value").isNotNull())
    return counts.join(_target_ids(tables, refs), ["ref", "value"], "left_anti")


def reference_counts(tables: TaskTables) -> DataFrame:
    """Per reference: all rows, rows with NULL, dangling rows and dangling values."""
    counts = _value_counts(tables, REFERENCES)
    found = _target_ids(tables, REFERENCES).withColumn("_found", F.lit(True))
    marked = counts.join(found, ["ref", "value"], "left")
    dangling = F.col("value").isNotNull() & F.col("_found").isNull()
    per_ref = marked.groupBy("ref").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0))
        .cast("bigint")
        .alias("null_rows"),
        F.coalesce(F.sum(F.when(dangling, F.col("rows"))), F.lit(0))
        .cast("bigint")
        .alias("dangling_rows"),
        F.count_if(dangling).alias("dangling_values"),
    )
    # One row per reference even when its table is empty.
    names = per_ref.sparkSession.createDataFrame(
        [(_ref_name(t, c), f"{target}.id") for t, c, target in REFERENCES],
        "ref string, target string",
    )
    return names.join(per_ref, "ref", "left").select(
        "ref",
        "target",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("rows", "null_rows", "dangling_rows", "dangling_values")
        ],
    )


def validate_task_tables(tables: TaskTables) -> DataFrame:
    """Per reference: rows with NULL, rows whose value has no target, and such values."""
    return reference_counts(tables).drop("rows")


class ReferenceCheckFailed(ValueError):
    """Some reference has more dangling rows than allowed."""


def require_valid_references(tables: TaskTables, max_dangling_share: float) -> list[dict]:
    """Validate every reference before reports run; fail when one is too broken.

    A reference fails when its dangling rows exceed ``max_dangling_share`` of
    its non-NULL rows. Returns the eight result rows (one per reference, so
    collecting them is safe) for logging.
    """
    report = [r.asDict() for r in reference_counts(tables).collect()]
    failed = []
    for r in report:
        with_value = r["rows"] - r["null_rows"]
        if with_value and r["dangling_rows"] / with_value > max_dangling_share:
            failed.append(f"{r['ref']}: {r['dangling_rows']} of {with_value} values dangle")
    if failed:
        raise ReferenceCheckFailed("; ".join(failed))
    return report


def quarantine_dangling_tasks(tables: TaskTables) -> DataFrame:
    """Tasks pointing to a stage, owner, project or company that does not exist.

    NULL references are not faults. The dangling (reference, value) pairs
    are found from distinct values and saved; when they fit the broadcast
    bound they are broadcast, so the tasks, scanned once more, are joined
    without being shuffled. Only their dangling pairs survive the join, so the
    final grouping by task id sees the flagged tasks alone.
    """
    require_checkpoint_dir(tables.tasks.sparkSession)
    refs = [("project_task", column, target) for column, target, _ in TASK_REFERENCES]
    bad = dangling_pairs(tables, refs).select("ref", "value").checkpoint(eager=True)
    bad = broadcast_if(bad, row_count_at_most(bad, BROADCAST_ROW_LIMIT))
    pairs = _pairs(tables, "project_task", [c for c, _, _ in TASK_REFERENCES], keep=["id"])
    hits = pairs.join(bad, ["ref", "value"])
    flags = [
        F.max(F.col("ref") == _ref_name("project_task", column)).alias(flag)
        for column, _, flag in TASK_REFERENCES
    ]
    return hits.groupBy("id").agg(*flags)


def write_quarantine(flagged: DataFrame, path: str) -> None:
    """Store the flagged tasks as a Parquet table in a new folder ``path``."""
    flagged.write.mode("errorifexists").parquet(path)


# --- SQL statements of the same results, for tests ---------------------------

VALIDATE_TASK_TABLES_SQL = " UNION ALL ".join(
    f"""SELECT '{table}.{column}' AS ref, '{target}.id' AS target,
       CAST(count(*) FILTER (WHERE {column} IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE {column} IS NOT NULL
            AND {column} NOT IN (SELECT id FROM {target})) AS BIGINT) AS dangling_rows,
       CAST(count(DISTINCT {column}) FILTER (WHERE {column} NOT IN (SELECT id FROM {target}))
            AS BIGINT) AS dangling_values
FROM {table}"""
    for table, column, target in REFERENCES
)

QUARANTINE_DANGLING_TASKS_SQL = """
SELECT * FROM (
    SELECT id,
           stage_id IS NOT NULL AND stage_id NOT IN (SELECT id FROM project_task_type) AS bad_stage,
           user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM res_users) AS bad_user,
           project_id IS NOT NULL AND project_id NOT IN (SELECT id FROM project_project)
               AS bad_project,
           company_id IS NOT NULL AND company_id NOT IN (SELECT id FROM res_company) AS bad_company
    FROM project_task
) WHERE bad_stage OR bad_user OR bad_project OR bad_company"""
