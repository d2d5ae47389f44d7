"""Join helpers: broadcast a side only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup table is broadcast only when it holds at most this many rows.
# Stage tables are configuration (tens of rows); the bound keeps a broadcast
# of a few columns well under the executors' memory even if one grows.
BROADCAST_ROW_LIMIT = 100_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows, counted where they lie."""
    return df.count() <= max_rows


def broadcast_if(df: DataFrame, fits: bool) -> DataFrame:
    """Hint a broadcast when the caller has checked the size; else let Spark choose."""
    return F.broadcast(df) if fits else df
