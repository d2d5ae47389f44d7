"""Dense row ids 1..n in a stated order, without funnelling rows into one task.

``row_number()`` over an unpartitioned window moves the whole report into a
single partition. Instead the rows are range-partitioned on the sort key,
sorted within each partition and written as one file per partition, so every
later read sees the same rows at the same places (range bounds come from
sampling, which need not repeat if the input were recomputed). A running sum
over the files' row counts (one row per file, so bounded by the partition
count) gives each file's offset, which is broadcast back and added to the
row's place in its file.

The files go to the folder the session names in ``spark.checkpoint.dir`` (or
``SparkContext.setCheckpointDir``), which every executor must reach, and are
removed when the application ends.
"""

from __future__ import annotations

import tempfile

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class CheckpointDirMissing(RuntimeError):
    """Numbering needs a shared checkpoint folder and none is configured."""


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Taken from ``spark.checkpoint.dir`` (or an earlier ``setCheckpointDir``).
    A session in local mode runs every task on this machine, so when nothing
    is configured there a fresh folder under the system temp folder is used;
    on a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if conf:
            sc.setCheckpointDir(conf)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="taskpulse-checkpoint-"))
        path = sc.getCheckpointDir()
    if not path:
        raise CheckpointDirMissing(
            "dense row ids need spark.checkpoint.dir set to a folder all executors share"
        )
    return path


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder path for one run's output, inside the shared checkpoint folder."""
    base = require_checkpoint_dir(spark).rstrip("/")
    return f"{base}/taskpulse-{purpose}-{uuid.uuid4().hex}"


def stored_once(df: DataFrame, purpose: str, group_bytes: int | None = None) -> DataFrame:
    """``df`` computed once and read back from files, which go when the application ends.

    Tasks that write or read such files hold a whole row group in memory. For
    rows of many kilobytes, ``group_bytes`` keeps the groups to about that size.
    """
    spark = df.sparkSession
    location = work_dir(spark, purpose)
    writer = df.write
    if group_bytes:
        # By default, sizes are looked at only after a hundred rows.
        writer = writer.options(**{"parquet.block.size": group_bytes, "parquet.page.size.row.check.min": 1})
    writer.parquet(location)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(location)


def with_dense_ids(
    df: DataFrame,
    order: list[Column],
    id_col: str = "id",
    partitions: int | None = None,
) -> DataFrame:
    """``df`` with ``id_col`` = 1..n following ``order`` (a total order on rows).

    ``order`` holds sort expressions such as ``F.asc_nulls_last("user_id")``.
    The id column comes first, followed by the columns of ``df``.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    saved = stored_once(df.repartitionByRange(n, *order).sortWithinPartitions(*order), "numbered")
    placed = saved.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    sizes = placed.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    # Names carry the partition's number, padded with zeros, then that of the file in it.
    running = Window.orderBy(F.length("_file"), "_file").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.select("_file", (F.sum("_n").over(running) - F.col("_n")).alias("_offset"))
    return placed.join(F.broadcast(offsets), "_file").select(
        (F.col("_offset") + F.col("_place") + 1).cast("bigint").alias(id_col),
        *[F.col(c) for c in df.columns],
    )
