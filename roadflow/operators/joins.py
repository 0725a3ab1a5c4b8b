"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension may have and still be broadcast: a few million short keys
# stay well under a hundred megabytes on every executor.
BROADCAST_MAX_ROWS = 2_000_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The size is checked, not guessed: a bounded count (``limit`` then
    ``count``) runs over the small side only.  Broadcasting it lets a join
    with a huge fact table (every raw reading) skip shuffling the facts;
    above the bound the join falls back to a shuffle join, where adaptive
    execution still splits skewed keys.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    return df.limit(max_rows + 1).count() <= max_rows
