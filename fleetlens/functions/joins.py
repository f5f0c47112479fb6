"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension side is broadcast only when it has at most this many rows.
BROADCAST_MAX_ROWS = 1_000_000


def sized_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``small`` marked for broadcast when its row count is proven to be at most
    ``max_rows``; otherwise unchanged, so the planner falls back to a shuffle join."""
    n = small.count()
    return F.broadcast(small) if n <= max_rows else small
