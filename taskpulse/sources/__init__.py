"""Reading the task tables with declared types."""

from taskpulse.sources.tables import (
    DECLARED_COLUMNS,
    REPORT_TABLES,
    SourceSchemaError,
    TaskTables,
    read_table,
    read_task_tables,
    scan_sources,
)

__all__ = [
    "DECLARED_COLUMNS",
    "REPORT_TABLES",
    "SourceSchemaError",
    "TaskTables",
    "read_table",
    "read_task_tables",
    "scan_sources",
]
