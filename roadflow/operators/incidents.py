"""Incidents, late alerts and cameras that disagree with their neighbours.

All three start from additive window state, so readings are scanned and
shuffled once and the ordered steps run on summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.measures import INDEX_SCALE
from roadflow.functions.status import window_flag
from roadflow.functions.text import fold_name_udf
from roadflow.functions.time import MICROS_PER_SECOND, add_seconds, seconds_between
from roadflow.operators.kpis import FIVE_MINUTES, ONE_HOUR, avg_index_col, merge_aggs, window_state
from roadflow.sources.readings import with_event_time

# Means that are added up and subtracted again keep this many places.
_EXACT = "decimal(28,18)"


def _mean_of_others(value: str, group) -> Column:
    """Mean of ``value`` over the other rows of a window partition; null where there are none."""
    n = F.count(value).over(group)
    rest = F.sum(F.col(value).cast(_EXACT)).over(group) - F.col(value).cast(_EXACT)
    return F.when(n > 1, rest.cast("double") / (n - 1))


def zone_incident_windows(readings: DataFrame, min_readings: int = 5, recent_hours: int = 3, min_jump: float = 0.2,
                          max_drift: float = 0.1) -> DataFrame:
    """Hours where one zone's congestion jumps against its own recent hours while the other zones stay level.

    Zones are folded names, so spelling does not matter.  An hour counts with
    at least ``min_readings`` indexes and is compared with the zone's counting
    hours among the ``recent_hours`` before it.  It is an incident when it lies
    ``min_jump`` or more above them and the mean of the other zones moved by at
    most ``max_drift`` either way.
    """
    measured = with_event_time(readings).where("zone is not null and congestion_index is not null")
    spelled = window_state(measured, ["zone"], ONE_HOUR).withColumn("zone", fold_name_udf("zone"))
    hours = spelled.groupBy("zone", "window_start").agg(*merge_aggs()).where(F.col("index_n") >= min_readings)
    number = F.floor(F.unix_micros("window_start") / F.lit(ONE_HOUR * MICROS_PER_SECOND))
    recent = Window.partitionBy("zone").orderBy(number).rangeBetween(-recent_hours, -1)
    hours = hours.select("zone", "window_start", avg_index_col().alias("congestion"))
    judged = hours.withColumn("recent_congestion", F.avg("congestion").over(recent)).where("recent_congestion is not null")
    same_hour = Window.partitionBy("window_start")
    compared = judged.select(
        "*", _mean_of_others("congestion", same_hour).alias("others_congestion"),
        _mean_of_others("recent_congestion", same_hour).alias("others_recent"))
    jump = F.round(F.col("congestion") - F.col("recent_congestion"), 9)
    drift = F.round(F.abs(F.col("others_congestion") - F.col("others_recent")), 9)
    return compared.where((jump >= min_jump) & (drift <= max_drift))


def alert_timeliness(readings: DataFrame) -> DataFrame:
    """For each zone window that was ever critical while its readings came in: when the alert rose, how late, if it held.

    Readings are summed per window and arrival time; running sums in arrival
    order then give the window's flag as it stood after each arrival.
    """
    state = window_state(with_event_time(readings), ["zone", "landed_at"])
    window = Window.partitionBy("window_start", "zone").orderBy("landed_at")
    so_far = window.rowsBetween(Window.unboundedPreceding, 0)
    flag = window_flag(F.sum("index_sum").over(so_far), F.sum("index_n").over(so_far))
    flagged = state.select("zone", "window_start", "landed_at", flag.alias("flag"))
    flagged = flagged.withColumn("changed", F.col("flag") != F.lag("flag", 1, "NORMAL").over(window))
    found = flagged.groupBy("window_start", "zone").agg(
        F.min(F.when(F.col("flag") == "CRITICAL", F.col("landed_at"))).alias("first_critical_at"),
        F.count_if("changed").alias("changes"),
        F.max_by("flag", "landed_at").alias("critical_flag"),
    ).where("first_critical_at is not null")
    late = seconds_between("first_critical_at", add_seconds("window_start", FIVE_MINUTES))
    return found.select("zone", "window_start", "first_critical_at", late.alias("delay_seconds"), "changes", "critical_flag")


def camera_peer_comparison(readings: DataFrame) -> DataFrame:
    """Each camera's mean congestion beside that of the other cameras in the same zone and 5 minutes.

    A camera counts once per window however much it sends.  Windows where it
    was alone in its zone are left out.
    """
    measured = with_event_time(readings).where("zone is not null and camera_id is not null and congestion_index is not null")
    own = window_state(measured, ["zone", "camera_id"]).select(
        "window_start", "zone", "camera_id", (F.col("index_sum") / (F.col("index_n") * INDEX_SCALE)).alias("own"))
    peers = _mean_of_others("own", Window.partitionBy("window_start", "zone"))
    return own.withColumn("peer", peers).where("peer is not null").groupBy("camera_id").agg(
        F.count("*").alias("comparisons"), F.avg("own").alias("own_congestion"), F.avg("peer").alias("peer_congestion"))
