"""Broadcast a join side only behind a check of its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table (rows) that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def fits_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether ``df`` has at most ``limit`` rows (counts at most ``limit + 1``)."""
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``limit`` rows, else ``df`` unchanged.

    The count runs only over the small lookup side (for example the region
    list), never over the large table it is joined to. Beyond the limit the
    join is left to Spark, which shuffles both sides.
    """
    return F.broadcast(df) if fits_broadcast(df, limit) else df
