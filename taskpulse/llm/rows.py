"""Rows of a documents table under a key that is never null and never repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskpulse.operators.numbering import require_checkpoint_dir, with_dense_ids


def with_row_key(documents: DataFrame) -> tuple[DataFrame, str]:
    """``documents`` with a further column that tells its rows apart, and that column's name.

    The key is ``doc_id`` itself where that is never null and never repeats.
    Otherwise rows are numbered by ``doc_id`` (nulls first), then by text, and
    the numbered table is saved in the checkpoint folder.
    """
    key = free_name(documents.columns, "row")
    ids = documents.groupBy("doc_id").agg(F.count(F.lit(1)).alias("copies"))
    if not ids.where(F.col("doc_id").isNull() | (F.col("copies") > 1)).limit(1).count():
        return documents.withColumn(key, F.col("doc_id").cast("bigint")), key
    order = [F.asc_nulls_first("doc_id"), F.xxhash64("text"), F.length("text")]
    return with_dense_ids(documents, order, id_col=key), key


def texts_of(keyed: DataFrame, key: str, *columns: str) -> DataFrame:
    """``row``, ``doc_id``, ``text`` (empty where null) and ``columns`` of a table with a row key."""
    return keyed.select(
        F.col(key).alias("row"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        *columns,
    )


def keyed_documents(documents: DataFrame, *columns: str) -> DataFrame:
    """``row``, ``doc_id``, ``text`` and ``columns`` of every document; see :func:`with_row_key`."""
    return texts_of(*with_row_key(documents.select("doc_id", "text", *columns)), *columns)


def saved(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and kept in the shared checkpoint folder."""
    require_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def hashed_sample(frame: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``frame``, picked by a hash of ``key``; all of them if there are no more."""
    share = min(1.0, rows / max(frame.count(), 1))
    return frame.where(F.pmod(F.xxhash64(key), F.lit(1 << 40)) < int(share * (1 << 40)))


def free_name(columns: list[str], wanted: str) -> str:
    """``wanted``, with underscores in front until no column has that name."""
    taken = {c.lower() for c in columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted
