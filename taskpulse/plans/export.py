"""Publishing the export: JSON documents by page, and JSON Lines files.

A single ``{"result": [...]}`` document holding every row would have to be
built in one place. Here each page of ``page_size`` consecutive ids becomes its
own document, built by a grouping whose groups hold at most ``page_size``
rows; files are written by the executors, never through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskpulse.plans.reports import EXPORT_COLUMNS, EXPORT_ROWS_SQL


def export_json_pages(export: DataFrame, page_size: int) -> DataFrame:
    """One ``{"result": [...]}`` document per page of ``page_size`` export rows.

    Page ``p`` holds ids ``p * page_size + 1`` to ``(p + 1) * page_size`` in id
    order; names that are NULL appear as ``null``. With no export rows there is
    exactly one document, page 0 with an empty list.
    """
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    item = F.struct(*[F.col(f"`{c}`").alias(c) for c in EXPORT_COLUMNS])
    pages = export.groupBy(
        F.floor((F.col("id") - 1) / page_size).cast("bigint").alias("page")
    ).agg(F.sort_array(F.collect_list(item)).alias("rows"))
    first = export.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("page"))
    complete = pages.join(first, "page", "full")
    empty = F.array().cast(pages.schema["rows"].dataType)
    document = F.to_json(
        F.struct(F.coalesce(F.col("rows"), empty).alias("result")),
        {"ignoreNullFields": "false"},
    )
    return complete.select("page", document.alias("document"))


def export_json_files(export: DataFrame, path: str) -> None:
    """Write the export rows as JSON Lines under ``path`` (NULL names kept as null).

    ``path`` must not exist yet; nothing already there is replaced.
    """
    export.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def read_export_json(spark, path: str) -> DataFrame:
    """Read exported JSON Lines back with the export's column types."""
    schema = (
        "id BIGINT, User STRING, Project STRING, Open BIGINT, Delay BIGINT, "
        "`Finish-Month` BIGINT, `Finish-Week` BIGINT"
    )
    return spark.read.schema(schema).json(path)


# --- SQL statement of the same result, for tests -----------------------------

EXPORT_JSON_PAGES_SQL = (
    "WITH export AS ("
    + EXPORT_ROWS_SQL
    + """),
pages AS (
    SELECT (id - 1) // {page_size} AS page,
           list(struct_pack(id := id, "User" := "User", "Project" := "Project",
                            "Open" := "Open", "Delay" := "Delay",
                            "Finish-Month" := "Finish-Month", "Finish-Week" := "Finish-Week")
                ORDER BY id) AS rows
    FROM export GROUP BY (id - 1) // {page_size}
)
SELECT CAST(p.page AS BIGINT) AS page,
       CAST(to_json(struct_pack(result := coalesce(pages.rows, []))) AS VARCHAR) AS document
FROM (SELECT page FROM pages UNION SELECT 0) p LEFT JOIN pages ON pages.page = p.page"""
)
