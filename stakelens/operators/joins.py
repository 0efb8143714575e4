"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a side is broadcast to every task; above it the join shuffles.
BROADCAST_MAX_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast only if it has at most ``max_rows`` rows.

    The count is one small job on the side being checked; a side that grows past the
    bound falls back to a shuffled join instead of exhausting executor memory.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def semi_join_subjects(df: DataFrame, key: str, addresses: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` is an ``address`` of ``addresses``."""
    wanted = addresses.select(F.col("address").alias(key)).distinct()
    return df.join(bounded_broadcast(wanted), key, "left_semi")
