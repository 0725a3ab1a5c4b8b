"""Stored speed summaries that answer percentiles for any range of dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.sources.readings import timed

POINTS = 1000  # a summary misses a rank by at most a thousandth of its readings, in some 16 KB


def speed_sketches(readings: DataFrame) -> DataFrame:
    """``event_date, zone, sketch``: a summary of the speeds of each zone and UTC event date.

    A summary is an array of up to 1001 points ``speed, readings``: each stands
    for the readings from the point before it up to its own speed, at most a
    thousandth of all unless they share one speed.  Equal speeds are counted
    map-side first, so a busy zone shuffles no more than its distinct speeds.
    Nothing is random: the same readings always give the same summary.
    """
    rows = timed(readings).where("avg_speed is not null and not isnan(avg_speed)")
    day = ["event_date", "zone"]
    counted = rows.groupBy(F.to_date("event_time").alias("event_date"), "zone", F.col("avg_speed").alias("speed")).agg(F.count("*").alias("n"))
    group = Window.partitionBy(*day)
    below = F.sum("n").over(group.orderBy("speed")) - F.col("n")
    part = F.floor(below * POINTS / F.sum("n").over(group))
    points = counted.withColumn("part", part).groupBy(*day, "part").agg(F.max("speed").alias("speed"), F.sum("n").alias("readings"))
    return points.groupBy(*day).agg(F.sort_array(F.collect_list(F.struct("speed", "readings"))).alias("sketch"))


def weekly_percentiles(sketches: DataFrame, points: tuple[int, ...] = (50, 90, 99)) -> DataFrame:
    """Percentiles for each zone and week (from Monday), from the stored summaries alone."""
    week = F.to_date(F.date_trunc("week", "event_date")).alias("week_start")
    merged = sketches.select("zone", week, F.inline("sketch")).groupBy("zone", "week_start", "speed").agg(F.sum("readings").alias("n"))
    group = Window.partitionBy("zone", "week_start")
    ranked = merged.select("*", F.sum("n").over(group.orderBy("speed")).alias("up_to"), F.sum("n").over(group).alias("readings"))
    return ranked.groupBy("zone", "week_start", "readings").agg(
        *(F.min(F.when(100 * F.col("up_to") >= p * F.col("readings"), F.col("speed"))).alias(f"p{p}") for p in points))
