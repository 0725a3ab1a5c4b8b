"""Unusual congestion of zones: lasting shifts of the level, and which zone it reaches first."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.time import add_seconds, iso_weekday
from roadflow.operators.asof import zone_keys
from roadflow.operators.joins import small_side
from roadflow.operators.kpis import FIVE_MINUTES, ONE_HOUR, avg_index_col, merge_aggs, window_state
from roadflow.sinks.tables import store
from roadflow.sources.readings import with_event_time


def hourly_by_zone_key(readings: DataFrame) -> DataFrame:
    """``zone, window_start, value``: the mean congestion of each hour with readings, all spellings of a zone together."""
    return congestion_by_zone_key(readings, ONE_HOUR)


def congestion_by_zone_key(readings: DataFrame, seconds: int) -> DataFrame:
    """``zone, window_start, value``: the mean congestion of each window with readings, all spellings of a zone together."""
    state = window_state(with_event_time(readings.where("zone is not null")), ["zone"], seconds)
    folded = state.join(small_side(zone_keys(readings)), "zone").groupBy(F.col("zone_key").alias("zone"), "window_start").agg(*merge_aggs())
    return folded.where("index_n > 0").select("zone", "window_start", avg_index_col().alias("value"))


def with_deviation(values: DataFrame) -> DataFrame:
    """Add ``deviation``: the value minus the zone's mean at that weekday and hour of day, to nine decimals."""
    alike = Window.partitionBy("zone", iso_weekday("window_start"), F.hour("window_start"))
    return values.withColumn("deviation", F.round(F.col("value") - F.avg("value").over(alike), 9))


def change_points(readings: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """For each zone, when its congestion shifted for good between ``start`` and ``end``, and how clearly.

    An hour's deviation is its value minus the zone's mean at that weekday and
    hour of day.  While the level stays, deviations cancel out as they add up;
    after a shift they pile up on one side.  The shift is where the running sum
    is farthest from zero (the earliest such hour on ties).  Deviations are
    added as whole billionths, so the sum does not depend on rounding.

    Returns ``zone, shifted_at, level_before, level_after`` (mean deviations)
    and ``strength``: the sum over the deviations' spread and the square root of
    their number.  Zones without any deviation give no row.  Readings are
    reduced to hours first; a zone has at most one row for each.
    """
    hours = hourly_by_zone_key(readings).where((F.col("window_start") >= F.lit(start)) & (F.col("window_start") < F.lit(end)))
    hours = with_deviation(hours)
    billionths = F.round(F.col("deviation") * 1e9).cast("long")
    zone = Window.partitionBy("zone")
    order = zone.orderBy("window_start")
    sums = hours.select(
        "zone", F.lead("window_start").over(order).alias("shifted_at"), F.sum(billionths).over(order).alias("before"),
        F.sum(billionths).over(zone).alias("whole"), F.row_number().over(order).alias("n_before"), F.count("*").over(zone).alias("n"),
        F.stddev_pop("deviation").over(zone).alias("spread"))
    splits = sums.where("shifted_at is not null and before <> 0")
    first = F.row_number().over(zone.orderBy(F.desc(F.abs("before")), "shifted_at"))
    best = splits.withColumn("place", first).where("place = 1")
    return best.select(
        "zone", "shifted_at", (F.col("before") / 1e9 / F.col("n_before")).alias("level_before"),
        ((F.col("whole") - F.col("before")) / 1e9 / (F.col("n") - F.col("n_before"))).alias("level_after"),
        (F.abs("before") / 1e9 / F.col("spread") / F.sqrt("n")).alias("strength"))


def lead_lag(readings: DataFrame, longest_minutes: int = 60, least_pairs: int = 100) -> DataFrame:
    """For each two zones, which one's unusual congestion comes first, and by how many minutes.

    The deviations of one zone from its usual level are paired with those of
    another zone 0, 5, ... ``longest_minutes`` later, and correlated.  Of both
    orders and all lags, the highest correlation gives ``leader, follower,
    lag_minutes, correlation, pairs``; ties go to the shorter lag, then to the
    first leader by name.  A lag with fewer than ``least_pairs`` pairs, or with a
    zone that never deviates differently, is not judged, and two zones without
    any judged lag give no row.

    Readings are first reduced to one row for each zone and 5 minutes.  The
    work then grows with the time span and the number of pairs of zones, which
    are added up on the map side, and not with the readings.
    """
    values = store(with_deviation(congestion_by_zone_key(readings, FIVE_MINUTES)), "zone-deviations")
    lags = F.sequence(F.lit(0), F.lit(longest_minutes), F.lit(FIVE_MINUTES // 60))
    first = values.select("window_start", F.col("zone").alias("leader"), F.col("deviation").alias("a"), F.explode(lags).alias("lag_minutes"))
    first = first.withColumn("window_start", add_seconds("window_start", F.col("lag_minutes") * 60))
    later = values.select("window_start", F.col("zone").alias("follower"), F.col("deviation").alias("b"))
    agreement = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    judged = first.join(later, "window_start").where("leader <> follower").groupBy("leader", "follower", "lag_minutes").agg(
        F.count("*").alias("pairs"), F.round(agreement, 9).alias("correlation"),
        ((F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))).alias("varied"),
    ).where(F.col("varied") & (F.col("pairs") >= least_pairs))
    best = F.min(F.struct((-F.col("correlation")).alias("order"), "lag_minutes", "leader", "follower", "correlation", "pairs"))
    both = judged.groupBy(F.least("leader", "follower"), F.greatest("leader", "follower")).agg(best.alias("best"))
    return both.select("best.leader", "best.follower", "best.lag_minutes", "best.correlation", "best.pairs")
