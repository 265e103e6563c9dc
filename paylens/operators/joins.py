"""Joins against a side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup side with at most this many rows is shipped to every task.  The
# default suits narrow rows (a key and a few numbers, under 100 bytes);
# callers with wider rows pass a smaller bound.
BROADCAST_MAX_ROWS = 1_000_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it provably has at most ``max_rows`` rows.

    The bound is checked with a count of the (small) side.  A larger side
    gets a sort-merge hint instead, so a size estimate that misses growth
    (an explode, say) cannot trigger a broadcast: both sides shuffle on the
    join key and adaptive execution splits skewed partitions.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df.hint("merge")
