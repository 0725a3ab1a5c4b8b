"""Exact decimal means.

Speeds and congestion indexes carry few decimals; up to four count.  Summing the doubles
makes the mean depend on summation order, and a last-bit error flips a
strict threshold.  Summing the values as scaled integers is exact and
order-free, so partial aggregates can be combined in any order (map-side,
across micro-batches, across incremental merges) and still give the same
answer, and the mean is a single correctly rounded division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four decimals leave room for the speeds of a trillion readings in one sum.
SPEED_SCALE = 10_000
INDEX_SCALE = 10_000


def scaled(value: str | Column, scale: int) -> Column:
    """``value * scale`` rounded half up to a whole number, as bigint.

    ``floor(x + 0.5)`` rather than ``round``: the same result for values
    that carry at most the scale's decimals, without a decimal conversion
    per row.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.floor(v * F.lit(scale) + F.lit(0.5)).cast("long")


def exact_mean(total: str | Column, count: str | Column, scale: int) -> Column:
    """Mean from a scaled-integer sum and a count; null when the count is 0."""
    t = F.col(total) if isinstance(total, str) else total
    n = F.col(count) if isinstance(count, str) else count
    return F.when(n > 0, t / (n * F.lit(scale))).cast("double")


def exact_sum(value: str | Column) -> Column:
    """Order-independent sum of doubles, as decimals of 18 places; null when all are null.

    Values are not rounded to the places that totals are compared at, so
    three thirds add up to one.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.sum(v.cast("decimal(28,18)")).cast("double")
