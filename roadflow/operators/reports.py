"""Reports and dashboard data over readings and 5-minute KPI rows.

Reports that need readings rolled up to hours, days or hours of day start
from the 5-minute additive state, never from a second pass over raw rows:
the raw scan and its one shuffle happen once, and what follows works on a
table whose size is bounded by zones times windows, not by reading volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.measures import SPEED_SCALE, exact_sum, scaled
from roadflow.functions.time import MICROS_PER_SECOND, iso_weekday
from roadflow.operators.kpis import (
    FIVE_MINUTES,
    avg_index_col,
    avg_speed_col,
    flag_col,
    merge_aggs,
    window_state,
)
from roadflow.sinks.tables import store
from roadflow.sources.readings import with_event_time


def five_minute_state(readings: DataFrame) -> DataFrame:
    """Additive 5-minute state per zone over readings with an event time."""
    return window_state(with_event_time(readings), ["zone"], FIVE_MINUTES)


def _zone_last():
    return F.asc_nulls_last("zone")


# ---------------------------------------------------------------- speed reports


def avg_speed_by_zone(kpis: DataFrame) -> DataFrame:
    """Mean of the windows' mean speeds per zone, slowest first (each window counts once)."""
    return (
        kpis.groupBy("zone")
        .agg(F.avg("avg_speed").alias("avg_speed_zone"))
        .orderBy(F.asc_nulls_last("avg_speed_zone"), _zone_last())
    )


def avg_speed_by_zone_events(readings: DataFrame) -> DataFrame:
    """Mean speed per zone over the readings themselves, slowest first.

    Every reading counts, with or without a valid event time.
    """
    state = readings.groupBy("zone").agg(*_speed_state())
    return state.select("zone", avg_speed_col().alias("avg_speed_zone")).orderBy(
        F.asc_nulls_last("avg_speed_zone"), _zone_last()
    )


def _speed_state():
    return [F.sum(scaled("avg_speed", SPEED_SCALE)).alias("speed_sum"), F.count("avg_speed").alias("speed_n")]


# --------------------------------------------------------- critical windows


def critical_zone_counts(kpis: DataFrame, flag: str = "CRITICAL", k: int = 10) -> DataFrame:
    """The ``k`` zones with the most windows flagged ``flag`` (windows, not readings).

    Ties are broken by zone, code-point order, the null zone last.
    """
    return (
        kpis.where(F.col("critical_flag") == F.lit(flag))
        .groupBy("zone")
        .agg(F.count(F.lit(1)).alias("critical_events"))
        .orderBy(F.desc("critical_events"), _zone_last())
        .limit(k)
    )


def flagged_windows(kpis: DataFrame, flag: str = "CRITICAL") -> DataFrame:
    """KPI rows whose flag equals ``flag`` exactly (all seven columns)."""
    return kpis.where(F.col("critical_flag") == F.lit(flag))


def critical_share_by_zone_day(kpis: DataFrame) -> DataFrame:
    """Per zone and UTC day of ``window_start``: windows, critical windows and their share."""
    return (
        kpis.groupBy("zone", F.to_date("window_start").alias("window_date"))
        .agg(
            F.count(F.lit(1)).alias("windows"),
            F.count_if(F.col("critical_flag") == "CRITICAL").alias("critical_windows"),
        )
        .withColumn("critical_share", F.col("critical_windows") / F.col("windows"))
    )


def busiest_windows(kpis: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` zone windows with the most vehicles, ranked 1 to ``k``.

    Ties go to the earlier window, then the zone in code-point order (null
    last).  The global top-k runs as a bounded per-partition heap
    (TakeOrderedAndProject); only the ``k`` survivors are numbered.
    """
    order = [F.desc("vehicle_count_total"), F.asc("window_start"), _zone_last()]
    top = kpis.where(F.col("vehicle_count_total").isNotNull()).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "zone",
        "window_start",
        "vehicle_count_total",
        "rolling_congestion_index",
    )


# ------------------------------------------------------------- hourly reports


def vehicles_per_hour(kpis: DataFrame) -> DataFrame:
    """Vehicles per calendar hour over all zones, oldest hour first; empty hours are absent."""
    return (
        kpis.groupBy(F.date_trunc("hour", "window_start").alias("hour_bucket"))
        .agg(F.sum("vehicle_count_total").alias("vehicles"))
        .orderBy("hour_bucket")
    )


def vehicles_per_hour_by_zone(kpis: DataFrame) -> DataFrame:
    """Vehicles and window count per zone and calendar hour."""
    return kpis.groupBy(F.date_trunc("hour", "window_start").alias("hour_bucket"), "zone").agg(
        F.sum("vehicle_count_total").alias("vehicles"),
        F.count(F.lit(1)).alias("windows"),
    )


def congestion_by_hour_of_day(kpis: DataFrame) -> DataFrame:
    """Sum of window mean congestion per UTC hour of day and zone, all dates folded together.

    The sum is taken in fixed point so it does not depend on
    the order rows arrive in.
    """
    return kpis.groupBy(F.hour("window_start").cast("int").alias("hour_of_day"), "zone").agg(
        exact_sum("rolling_congestion_index").alias("total_congestion")
    )


def top_congested_zones(by_hour: DataFrame, n: int = 5) -> DataFrame:
    """For each hour of day, the ``n`` zones with the highest summed congestion.

    Totals are compared at nine decimals, nulls rank last, ties go to the
    zone in code-point order (null last).  Catalyst plans the rank filter as
    a per-partition ``WindowGroupLimit`` before the final window.
    """
    w = Window.partitionBy("hour_of_day").orderBy(
        F.desc_nulls_last(F.round("total_congestion", 9)), _zone_last()
    )
    return (
        by_hour.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= n)
        .drop("_rank")
        .orderBy(F.asc("hour_of_day"), F.desc_nulls_last("total_congestion"), _zone_last())
    )


def top_congested_zones_by_date(kpis: DataFrame, n: int = 5) -> DataFrame:
    """For each hour of each date, the ``n`` zones with the highest summed congestion; ranked as in ``top_congested_zones``."""
    hours = kpis.groupBy(
        F.to_date("window_start").alias("window_date"), F.hour("window_start").cast("int").alias("hour_of_day"), "zone"
    ).agg(exact_sum("rolling_congestion_index").alias("total_congestion"))
    order = Window.partitionBy("window_date", "hour_of_day").orderBy(
        F.desc_nulls_last(F.round("total_congestion", 9)), _zone_last())
    return (
        hours.withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") <= n)
        .drop("_rank")
        .orderBy("window_date", "hour_of_day", F.desc_nulls_last("total_congestion"), _zone_last())
    )


def hours_of_day_heatmap(readings: DataFrame) -> DataFrame:
    """Mean congestion per zone for each UTC hour of day, one column ``h00``..``h23``.

    Readings are rolled up to (zone, hour) state first, so the pivot works
    on at most 24 rows per zone; all 24 columns are always present.
    """
    per_hour = (
        five_minute_state(readings)
        .groupBy("zone", F.hour("window_start").alias("_hour"))
        .agg(*merge_aggs())
        .select("zone", "_hour", avg_index_col().alias("_mean"))
    )
    wide = per_hour.groupBy("zone").pivot("_hour", list(range(24))).agg(F.first("_mean"))
    return wide.select("zone", *[F.col(str(h)).cast("double").alias(f"h{h:02d}") for h in range(24)])


# -------------------------------------------------------------- zone summaries


def zone_kpi_summary(kpis: DataFrame) -> DataFrame:
    """Per zone over its windows: mean speed, vehicles, mean congestion, windows, critical windows."""
    return kpis.groupBy("zone").agg(
        F.avg("avg_speed").alias("avg_speed"),
        F.sum("vehicle_count_total").alias("vehicle_count_total"),
        F.avg("rolling_congestion_index").alias("mean_congestion_index"),
        F.count(F.lit(1)).alias("window_count"),
        F.count_if(F.col("critical_flag") == "CRITICAL").alias("critical_window_count"),
    )


def daily_zone_summary(readings: DataFrame) -> DataFrame:
    """Per UTC event date and zone: readings, vehicles, mean speed, mean congestion, critical windows.

    The daily figures and the count of critical 5-minute windows come from
    the same 5-minute state, so the raw readings are scanned and shuffled once.
    """
    state = five_minute_state(readings).withColumn("_critical", flag_col() == "CRITICAL")
    day = state.groupBy(F.to_date("window_start").alias("event_date"), "zone").agg(
        *merge_aggs(), F.count_if("_critical").alias("critical_windows")
    )
    return day.select(
        "event_date",
        "zone",
        "readings",
        "vehicles",
        avg_speed_col().alias("avg_speed"),
        avg_index_col().alias("avg_congestion"),
        "critical_windows",
    )


def day_over_day_change(daily: DataFrame) -> DataFrame:
    """Each zone's daily vehicles next to the previous calendar day's (null when that day has no row)."""
    days = Window.partitionBy("zone").orderBy("event_date")
    adjacent = F.lag("event_date").over(days) == F.date_sub("event_date", 1)
    return daily.withColumn("prev_vehicles", F.when(adjacent, F.lag("vehicles").over(days))).select(
        "zone",
        "event_date",
        "vehicles",
        "prev_vehicles",
        (F.col("vehicles") - F.col("prev_vehicles")).alias("change"),
    )


def zone_rank_by_day(daily: DataFrame) -> DataFrame:
    """Dense rank of zones within each day by vehicles, largest first, nulls sharing the last rank."""
    w = Window.partitionBy("event_date").orderBy(F.desc_nulls_last("vehicles"))
    return daily.select("event_date", "zone", "vehicles", F.dense_rank().over(w).cast("int").alias("rank"))


def peak_hour_per_zone(readings: DataFrame) -> DataFrame:
    """For each zone and event date, the UTC hour with the most vehicles (earliest on ties)."""
    hourly = (
        five_minute_state(readings)
        .groupBy("zone", F.to_date("window_start").alias("event_date"), F.hour("window_start").alias("hour"))
        .agg(F.coalesce(F.sum("vehicles"), F.lit(0)).alias("vehicles"))
    )
    best = hourly.groupBy("zone", "event_date").agg(
        F.max(F.struct(F.col("vehicles"), (-F.col("hour")).alias("neg_hour"))).alias("_best")
    )
    return best.select(
        "zone",
        "event_date",
        (-F.col("_best.neg_hour")).cast("int").alias("peak_hour"),
        F.col("_best.vehicles").cast("long").alias("vehicles"),
    )


def weekday_hour_profile(readings: DataFrame) -> DataFrame:
    """Per zone, ISO weekday (1 = Monday) and UTC hour: readings, mean congestion, vehicles."""
    state = five_minute_state(readings)
    prof = state.groupBy(
        "zone",
        iso_weekday("window_start").alias("weekday"),
        F.hour("window_start").cast("int").alias("hour"),
    ).agg(*merge_aggs())
    return prof.select(
        "zone", "weekday", "hour", "readings", avg_index_col().alias("avg_congestion"), "vehicles"
    )


def zone_hour_rollup(readings: DataFrame) -> DataFrame:
    """Readings and vehicles per (zone, date, hour) with subtotals per day, per zone and overall.

    ``level`` tells a subtotal from a null zone: 0 per hour, 1 per day,
    2 per zone, 3 the grand total.  The rollup runs on hourly totals.
    """
    hourly = five_minute_state(readings).groupBy(
        "zone",
        F.to_date("window_start").alias("event_date"),
        F.hour("window_start").cast("int").alias("hour"),
    ).agg(F.sum("readings").alias("readings"), F.sum("vehicles").alias("vehicles"))
    rolled = hourly.rollup("zone", "event_date", "hour").agg(
        F.grouping_id().alias("_gid"),
        F.sum("readings").alias("readings"),
        F.sum("vehicles").alias("vehicles"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    return rolled.select(level.cast("int").alias("level"), "zone", "event_date", "hour", "readings", "vehicles")


# ------------------------------------------------------------- time series


def rolling_congestion_average(kpis: DataFrame, span_minutes: int = 30) -> DataFrame:
    """Per zone, the mean of the window means whose start lies in ``(t - span, t]``.

    Missing windows are simply absent.  The frame is a range on event time,
    partitioned by zone over KPI rows: at most one row per zone and window,
    so a partition grows with the time span covered, not with reading volume.
    """
    span = span_minutes * 60 * MICROS_PER_SECOND
    w = Window.partitionBy("zone").orderBy(F.unix_micros("window_start")).rangeBetween(-(span - 1), 0)
    return kpis.select(
        "zone", "window_start", "rolling_congestion_index",
        F.avg("rolling_congestion_index").over(w).alias("rolling_avg"),
    )


def congestion_episodes(kpis: DataFrame, window_minutes: int = 5) -> DataFrame:
    """Per zone, maximal runs of back-to-back CRITICAL windows (gaps and islands).

    Consecutive critical windows share an island number ``slot - row_number``;
    a missing or NORMAL window breaks the run because it breaks the slot sequence.
    """
    size = window_minutes * 60 * MICROS_PER_SECOND
    crit = kpis.where(F.col("critical_flag") == "CRITICAL").withColumn(
        "_slot", F.floor(F.unix_micros("window_start") / F.lit(size)).cast("long")
    )
    w = Window.partitionBy("zone").orderBy("_slot")
    islands = crit.withColumn("_island", F.col("_slot") - F.row_number().over(w))
    return islands.groupBy("zone", "_island").agg(
        F.min("window_start").alias("episode_start"),
        F.max("window_end").alias("episode_end"),
        F.count(F.lit(1)).alias("windows"),
        F.max("rolling_congestion_index").alias("peak_index"),
    ).drop("_island")


def congestion_anomalies(hourly: DataFrame, min_rows: int = 5, threshold: float = 3.0) -> DataFrame:
    """Hours whose zone congestion lies ``threshold`` or more sample deviations from that zone's
    usual level at that hour of day.

    The baseline (mean, sample deviation, count) is one row per zone and
    hour of day; it is joined back on (zone, hour) with null-safe equality.
    """
    rows = hourly.where(F.col("hourly_congestion").isNotNull()).withColumn(
        "_hod", F.hour("window_start")
    )
    base = rows.groupBy(F.col("zone").alias("_zone"), F.col("_hod").alias("_bhod")).agg(
        F.avg("hourly_congestion").alias("baseline_mean"),
        F.stddev_samp("hourly_congestion").alias("baseline_std"),
        F.count(F.lit(1)).alias("_n"),
    ).where((F.col("_n") >= min_rows) & (F.col("baseline_std") > 0))
    joined = rows.join(
        base, on=rows["zone"].eqNullSafe(base["_zone"]) & (rows["_hod"] == base["_bhod"]), how="inner"
    )
    z = (F.col("hourly_congestion") - F.col("baseline_mean")) / F.col("baseline_std")
    return joined.select(
        "zone", "window_start", "hourly_congestion", "baseline_mean", "baseline_std", z.alias("z")
    ).where(F.abs(F.col("z")) >= threshold)


def fill_empty_windows(kpis: DataFrame, start: dt.datetime, end: dt.datetime,
                       window_minutes: int = 5) -> DataFrame:
    """A dense series per zone: every window in ``[start, end)``, empty ones filled.

    The grid is generated per (zone, day) and then per window, so the
    expansion is spread over many tasks; real KPI rows are joined on
    (zone, window_start).  Empty windows have 0 vehicles and null means.
    """
    step = window_minutes * 60
    start_ts = F.lit(start).cast("timestamp")
    end_ts = F.lit(end).cast("timestamp")
    in_span = kpis.where(
        (F.col("window_start") >= start_ts) & (F.col("window_start") < end_ts) & F.col("zone").isNotNull()
    )
    in_span = store(in_span, "series-windows")  # used for the zones and for the values
    zones = in_span.select("zone").distinct()
    days = zones.withColumn(
        "_day", F.explode(F.sequence(F.date_trunc("day", start_ts), end_ts, F.expr("INTERVAL 1 DAY")))
    )
    day_micros = 86400 * MICROS_PER_SECOND
    per_day = F.sequence(F.lit(0), F.lit(day_micros // (step * MICROS_PER_SECOND) - 1))
    grid = (
        days.repartition("zone", "_day")
        .withColumn("_i", F.explode(per_day))
        .withColumn(
            "window_start",
            F.timestamp_micros(F.unix_micros("_day") + F.col("_i").cast("long") * F.lit(step * MICROS_PER_SECOND).cast("long")),
        )
        .where((F.col("window_start") >= start_ts) & (F.col("window_start") < end_ts))
        .select("zone", "window_start")
    )
    data = in_span.select(
        "zone", "window_start", "vehicle_count_total", "avg_speed", "rolling_congestion_index",
        F.lit(True).alias("has_data"),
    )
    filled = grid.join(data, on=["zone", "window_start"], how="left")
    return filled.select(
        "zone",
        "window_start",
        F.coalesce("has_data", F.lit(False)).alias("has_data"),
        F.when(F.col("has_data"), F.col("vehicle_count_total")).otherwise(F.lit(0).cast("long")).alias("vehicle_count_total"),
        "avg_speed",
        "rolling_congestion_index",
    )
