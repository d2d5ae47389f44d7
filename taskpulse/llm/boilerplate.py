"""Lines that many sites share: found by HyperLogLog sketches, removed but for their first place."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from taskpulse.llm.rows import free_name, saved, texts_of, with_row_key

#: Lines on at least this many sites are boilerplate.
MIN_SITES = 10
#: Base-2 logarithm of a sketch's registers, and the standard error of its estimate.
SKETCH_BITS = 12
SKETCH_ERROR = 1.04 / 2 ** (SKETCH_BITS / 2)


def site_spread(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``line_hash`` and ``first`` place of every line on at least ``min_sites`` sites.

    ``lines`` has ``row``, ``position``, ``line_hash`` and ``site``. Sketches
    are built per task and merged, so a line of a third of all documents moves
    one small sketch per task. Lines whose estimate lies within three standard
    errors of the threshold get an exact count.
    """
    spread = saved(
        lines.groupBy("line_hash")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"),
            F.min(F.struct("row", "position")).alias("first"),
            F.count(F.lit(1)).alias("places"),
        )
        .where(F.col("places") >= min_sites)
        .where(F.col("sites") >= int(min_sites * (1 - 3 * SKETCH_ERROR)))
    )
    sure = F.col("sites") > min_sites * (1 + 3 * SKETCH_ERROR)
    near = spread.where(~sure).select("line_hash")
    exact = (
        lines.join(near, "line_hash", "left_semi")
        .groupBy("line_hash", "site")
        .agg(F.lit(1).alias("one"))
        .groupBy("line_hash")
        .agg(F.count(F.lit(1)).alias("exact"))
        .where(F.col("exact") >= min_sites)
    )
    found = spread.where(sure).select("line_hash", "first")
    return found.unionByName(spread.join(exact, "line_hash").select("line_hash", "first"))


@F.pandas_udf(StringType())
def _other_lines(texts: pd.Series, removed: pd.Series) -> pd.Series:
    """Each text without the lines at the removed positions."""

    def rest(text: str, positions: list[int]) -> str:
        gone = set(positions)
        return "\n".join([line for k, line in enumerate(text.split("\n")) if k not in gone])

    return pd.Series([None if t is None else rest(t, p) for t, p in zip(texts, removed)], dtype=object)


# Otherwise each later filter or column that uses the new text runs the function again, in further Python workers.
_other_lines = _other_lines.asNondeterministic()


def without_boilerplate(documents: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``documents`` without the lines that at least ``min_sites`` sites share, and two counts.

    A line counts without the white space around it; blank lines stay. The
    first place of a boilerplate line (smallest ``doc_id``, then the earliest
    line) keeps it, so no text is lost altogether. All columns stay;
    ``n_lines`` and ``n_removed`` are added (with underscores in front where a
    column has that name). Rows with a null ``site`` form one site. A null text
    stays null and has no lines; an empty table gives an empty result.
    """
    keyed, key = with_row_key(documents)
    docs = texts_of(keyed, key, F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"))
    lines = (
        docs.select("row", "site", F.posexplode(F.split("text", "\n")).alias("position", "line"))
        .withColumn("line", F.trim("line", F.lit(" \t\r\x0b\x0c")))
        .where("line <> ''")
        .select("row", "site", "position", F.xxhash64("line").alias("line_hash"))
    )
    shared = site_spread(lines, min_sites)
    removed = (
        lines.join(shared, "line_hash")
        .where((F.col("row") != F.col("first.row")) | (F.col("position") != F.col("first.position")))
        .groupBy("row")
        .agg(F.collect_list("position").alias("removed"))
    )
    gone = free_name(keyed.columns, "removed")
    out = keyed.join(removed.select(F.col("row").alias(key), F.col("removed").alias(gone)), key, "left")
    old = F.split("text", "\n")
    kept = _other_lines(F.when(F.col(gone).isNotNull(), F.col("text")), F.col(gone))
    n_lines, n_removed = free_name(documents.columns, "n_lines"), free_name(documents.columns, "n_removed")
    return out.select(
        *[F.when(F.col(gone).isNull(), F.col(c)).otherwise(kept).alias(c) if c == "text" else F.col(c) for c in documents.columns],
        F.when(F.col("text").isNull(), 0).otherwise(F.size(old)).cast("bigint").alias(n_lines),
        F.coalesce(F.size(F.col(gone)), F.lit(0)).cast("bigint").alias(n_removed),
    )

