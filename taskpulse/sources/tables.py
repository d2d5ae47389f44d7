"""Typed access to the task tables.

Every table is read with its declared column types. Reading checks the file
schema only (no Spark job): a missing table, a missing needed column or a
column whose stored type cannot widen to the declared one raises
:class:`SourceSchemaError` naming the table and the column. Extra columns are
ignored, and column pruning still reaches the Parquet scan because the typed
projection is a plain ``select``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared column types of every table, in the order the tables store them.
DECLARED_COLUMNS: dict[str, dict[str, str]] = {
    "project_task": {
        "id": "bigint",
        "name": "string",
        "user_id": "bigint",
        "project_id": "bigint",
        "company_id": "bigint",
        "stage_id": "bigint",
        "active": "boolean",
        "date_deadline": "date",
        "date_last_stage_update": "timestamp_ntz",
        "create_date": "timestamp_ntz",
        "write_date": "timestamp_ntz",
    },
    "project_task_log": {
        "change_id": "bigint",
        "task_id": "bigint",
        "op": "string",
        "write_date": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "name": "string",
        "user_id": "bigint",
        "project_id": "bigint",
        "company_id": "bigint",
        "stage_id": "bigint",
        "active": "boolean",
        "date_deadline": "date",
        "date_last_stage_update": "timestamp_ntz",
    },
    "project_task_type": {"id": "bigint", "name": "string", "sequence": "int"},
    "project_task_type_rel": {"type_id": "bigint", "project_id": "bigint"},
    "project_project": {"id": "bigint", "analytic_account_id": "bigint"},
    "account_analytic_account": {"id": "bigint", "name": "string"},
    "res_users": {"id": "bigint", "login": "string", "partner_id": "bigint"},
    "res_partner": {"id": "bigint", "name": "string"},
    "res_company": {"id": "bigint", "name": "string"},
}

# The task columns the status reports read; the change-feed jobs need all.
TASK_REPORT_COLUMNS = (
    "id",
    "user_id",
    "project_id",
    "company_id",
    "stage_id",
    "active",
    "date_deadline",
    "date_last_stage_update",
)

# The seven tables the reports read, in the order scan_sources lists them.
REPORT_TABLES = (
    "project_task",
    "project_task_type",
    "project_task_type_rel",
    "project_project",
    "account_analytic_account",
    "res_users",
    "res_partner",
)

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType)

# Stored types that widen to each declared type without loss.
_WIDENS_TO: dict[str, tuple[type, ...]] = {
    "bigint": (T.LongType, *_INTEGRAL),
    "int": _INTEGRAL,
    "boolean": (T.BooleanType,),
    "date": (T.DateType,),
    "timestamp_ntz": (T.TimestampNTZType, T.TimestampType, T.DateType),
    "string": (T.StringType, T.VarcharType, T.CharType),
}


class SourceSchemaError(ValueError):
    """A table or a needed column is missing or has an unusable type."""


def table_path(location: str, table: str) -> str:
    """Where a table lives under a location: ``<location>/<table>.parquet``."""
    return f"{location.rstrip('/')}/{table}.parquet"


def conform(df: DataFrame, table: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Select the needed columns of ``table`` from ``df`` with their declared types."""
    declared = DECLARED_COLUMNS[table]
    wanted = list(columns) if columns is not None else list(declared)
    stored = {f.name: f.dataType for f in df.schema.fields}
    picked = []
    for name in wanted:
        if name not in declared:
            raise SourceSchemaError(f"{table}: column {name!r} is not declared")
        kind = declared[name]
        if name not in stored:
            raise SourceSchemaError(f"{table}: needed column {name!r} is missing")
        if not isinstance(stored[name], _WIDENS_TO[kind]):
            raise SourceSchemaError(
                f"{table}: column {name!r} is {stored[name].simpleString()}, "
                f"which cannot be read as {kind}"
            )
        picked.append(F.col(name).cast(kind).alias(name))
    return df.select(*picked)


def read_raw_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """One table from ``location`` as stored (all columns, stored types)."""
    if table not in DECLARED_COLUMNS:
        raise SourceSchemaError(f"unknown table {table!r}")
    path = table_path(location, table)
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        raise SourceSchemaError(f"{table}: table not found at {path}") from exc


def read_table(
    spark: SparkSession, location: str, table: str, columns: Iterable[str] | None = None
) -> DataFrame:
    """Read one table from ``location`` with its declared types."""
    return conform(read_raw_table(spark, location, table), table, columns)


class TaskTables:
    """The task tables of one database snapshot, read lazily and typed.

    Build it with :meth:`read` for tables stored under a location, with
    :meth:`from_catalog` for catalog tables and views, or with
    :meth:`from_frames` for DataFrames already in hand (tests, JDBC reads).
    Each property returns the typed DataFrame of one table.
    """

    def __init__(self, raw_loader: Callable[[str], DataFrame]):
        self._raw_loader = raw_loader
        self._raw_cache: dict[str, DataFrame] = {}
        self._cache: dict[tuple[str, tuple[str, ...] | None], DataFrame] = {}
        # Results of size checks and similar facts, computed once per snapshot.
        self.memo: dict[str, object] = {}

    @classmethod
    def read(cls, spark: SparkSession, location: str) -> TaskTables:
        return cls(lambda table: read_raw_table(spark, location, table))

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str | None = None) -> TaskTables:
        """Tables registered in the session catalog (or temp views), by their names."""

        def load(table: str) -> DataFrame:
            name = f"{database}.{table}" if database else table
            if not spark.catalog.tableExists(name):
                raise SourceSchemaError(f"{table}: no table or view named {name}")
            return spark.table(name)

        return cls(load)

    @classmethod
    def from_frames(cls, frames: Mapping[str, DataFrame]) -> TaskTables:
        def load(table: str) -> DataFrame:
            if table not in frames:
                raise SourceSchemaError(f"{table}: table not given")
            return frames[table]

        return cls(load)

    def raw(self, name: str) -> DataFrame:
        """A table as stored, before the typed projection (partition columns kept)."""
        if name not in self._raw_cache:
            self._raw_cache[name] = self._raw_loader(name)
        return self._raw_cache[name]

    def table(self, name: str, columns: Iterable[str] | None = None) -> DataFrame:
        key = (name, tuple(columns) if columns is not None else None)
        if key not in self._cache:
            self._cache[key] = conform(self.raw(name), name, key[1])
        return self._cache[key]

    @property
    def tasks(self) -> DataFrame:
        """project_task, the columns the reports read."""
        return self.table("project_task", TASK_REPORT_COLUMNS)

    @property
    def task_rows(self) -> DataFrame:
        """project_task with every declared column (for change-feed merging)."""
        return self.table("project_task")

    @property
    def task_log(self) -> DataFrame:
        return self.table("project_task_log")

    @property
    def stages(self) -> DataFrame:
        return self.table("project_task_type")

    @property
    def stage_links(self) -> DataFrame:
        return self.table("project_task_type_rel")

    @property
    def projects(self) -> DataFrame:
        return self.table("project_project")

    @property
    def accounts(self) -> DataFrame:
        return self.table("account_analytic_account")

    @property
    def users(self) -> DataFrame:
        return self.table("res_users")

    @property
    def partners(self) -> DataFrame:
        return self.table("res_partner")

    @property
    def companies(self) -> DataFrame:
        return self.table("res_company")

    def with_tasks(self, tasks: DataFrame) -> TaskTables:
        """The same tables with project_task replaced (e.g. by a merged snapshot)."""
        parent = self

        def load(table: str) -> DataFrame:
            return tasks if table == "project_task" else parent.raw(table)

        child = TaskTables(load)
        # Facts about the other tables (such as size checks) still hold.
        child.memo = self.memo
        return child


def read_task_tables(spark: SparkSession, location: str) -> TaskTables:
    """Typed, lazily read task tables stored under ``location``."""
    return TaskTables.read(spark, location)


def scan_sources(tables: TaskTables) -> DataFrame:
    """Row count of each of the seven report tables, read with declared types.

    Schema problems surface while the plan is built, before any job runs.
    Of the tasks, only the title and what reports read must be there. The
    counts need no column data, so the scans read only Parquet metadata.
    """
    needed = {"project_task": ("name", *TASK_REPORT_COLUMNS)}
    counts = [
        tables.table(name, needed.get(name)).groupBy().count().select(
            F.lit(name).alias("table"), F.col("count").cast("bigint").alias("row_count")
        )
        for name in REPORT_TABLES
    ]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


# --- SQL statement of the same result, for tests -----------------------------

SCAN_SOURCES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS \"table\", count(*) AS row_count FROM {name}" for name in REPORT_TABLES
)
