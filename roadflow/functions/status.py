"""Status rules for single readings and for aggregated windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadflow.functions.measures import INDEX_SCALE, scaled

# Labels a camera reading can carry.
STATUSES = ["NORMAL", "BUSY", "CRITICAL"]

# Reading-level thresholds on the congestion index (strictly greater than).
READING_CRITICAL_ABOVE = 0.85
READING_BUSY_ABOVE = 0.60

# Window-level threshold on the mean congestion index (strictly greater than).
WINDOW_CRITICAL_ABOVE = 0.70


def classify_status(
    index: str | Column,
    critical_above: float = READING_CRITICAL_ABOVE,
    busy_above: float = READING_BUSY_ABOVE,
    scale: int = INDEX_SCALE,
) -> Column:
    """CRITICAL / BUSY / NORMAL from one congestion index, null for a null index.

    The comparison is made on the index as the decimal number it prints
    as (scaled to an integer), so 0.85 is BUSY and 0.60 is NORMAL even where
    binary floating point would land a hair above the threshold.
    """
    idx = F.col(index) if isinstance(index, str) else index
    s = scaled(idx, scale)
    return (
        F.when(idx.isNull(), F.lit(None).cast("string"))
        .when(s > F.lit(round(critical_above * scale)), F.lit("CRITICAL"))
        .when(s > F.lit(round(busy_above * scale)), F.lit("BUSY"))
        .otherwise(F.lit("NORMAL"))
    )


def window_flag(index_sum: Column, index_count: Column, threshold: float = WINDOW_CRITICAL_ABOVE,
                scale: int = INDEX_SCALE) -> Column:
    """CRITICAL when the exact mean of a window's indexes exceeds ``threshold``.

    ``index_sum`` is the sum of the scaled indexes and ``index_count`` their
    number; the test ``sum > threshold * count`` is done in integers, so seven
    readings of 0.70 stay NORMAL.  A window with no index is NORMAL.
    """
    limit = F.lit(round(threshold * scale)) * index_count
    return F.when(index_sum > limit, F.lit("CRITICAL")).otherwise(F.lit("NORMAL"))
