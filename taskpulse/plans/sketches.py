"""Small stored summaries of days overdue, from which quantiles of any set of projects follow."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Values that a sketch keeps at its finest level. It has at most a few kilobytes, however many
#: tasks it covers, and its quantiles are about 0.4 % of all ranks off, also after merging.
SKETCH_SIZE = 1024


def overdue_summaries(delayed: DataFrame) -> DataFrame:
    """Per project (NULL is one) the number of delayed tasks and a KLL sketch of their days overdue."""
    return delayed.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("delayed"), F.kll_sketch_agg_bigint("days_overdue", F.lit(SKETCH_SIZE)).alias("days")
    )


def store_overdue_summaries(delayed: DataFrame, path: str) -> None:
    """Write the summaries to a new folder ``path``."""
    overdue_summaries(delayed).write.mode("errorifexists").parquet(path)


def overdue_quantiles(
    spark: SparkSession, path: str, project_sets: Mapping[str, Iterable[int | None]]
) -> DataFrame:
    """Delayed tasks of each named set of projects, and the median and 90th percentile of their days overdue.

    Reads stored summaries only. The count is exact. Projects may be in several
    sets; one that a set names twice counts once, and one without delayed tasks
    adds nothing. A set without any has NULL quantiles.
    """
    names = spark.createDataFrame([(name,) for name in project_sets], "set_name string")
    members = spark.createDataFrame(
        [(name, i) for name, ids in project_sets.items() for i in set(ids)], "set_name string, wanted bigint"
    )
    summaries = spark.read.parquet(path)
    merged = (
        summaries.join(members, F.col("project_id").eqNullSafe(F.col("wanted")))
        .groupBy("set_name")
        .agg(F.sum("delayed").alias("delayed"), F.kll_merge_agg_bigint("days").alias("days"))
    )
    return names.join(merged, "set_name", "left").select(
        "set_name",
        F.coalesce("delayed", F.lit(0)).cast("bigint").alias("delayed"),
        F.kll_sketch_get_quantile_bigint("days", F.lit(0.5)).alias("p50_days"),
        F.kll_sketch_get_quantile_bigint("days", F.lit(0.9)).alias("p90_days"),
    )
