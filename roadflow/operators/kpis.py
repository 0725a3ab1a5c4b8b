"""Event-time window KPIs.

Everything here is built on one additive state per (window, key): row
count, scaled-integer sums and counts of speed and congestion, and the
vehicle sum.  The state is exact and order-free, so Spark aggregates it
partially on the map side (one row per key and partition crosses the
shuffle, however hot a zone is), finer windows roll up into coarser ones,
and streaming or incremental runs can merge it batch by batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.functions.measures import INDEX_SCALE, SPEED_SCALE, exact_mean, scaled
from roadflow.functions.status import WINDOW_CRITICAL_ABOVE, window_flag
from roadflow.functions.time import add_seconds, floor_time
from roadflow.operators.joins import is_small
from roadflow.schemas import HOURLY_COLUMNS, KPI_COLUMNS
from roadflow.sources.readings import with_event_time

FIVE_MINUTES = 300
ONE_HOUR = 3600

# Additive state columns and how two states combine (all by sum).
STATE_COLUMNS = ["readings", "speed_sum", "speed_n", "vehicles", "index_sum", "index_n"]


def state_aggs() -> list[Column]:
    """Aggregates of the additive state over raw rows."""
    return [
        F.count(F.lit(1)).alias("readings"),
        F.sum(scaled("avg_speed", SPEED_SCALE)).alias("speed_sum"),
        F.count("avg_speed").alias("speed_n"),
        F.sum("vehicle_count").alias("vehicles"),
        F.sum(scaled("congestion_index", INDEX_SCALE)).alias("index_sum"),
        F.count("congestion_index").alias("index_n"),
    ]


def merge_aggs() -> list[Column]:
    """Aggregates that combine states (sums of the parts; null stays null only if all are null)."""
    return [F.sum(c).alias(c) for c in STATE_COLUMNS]


def window_state(readings: DataFrame, keys: list[str], seconds: int = FIVE_MINUTES,
                 time_col: str = "event_time") -> DataFrame:
    """Additive state per (``window_start``, keys) over the readings that have an event time.

    ``time_col`` may be null.  Rows without a time fall into one null
    bucket per key, dropped after the aggregate by ``count(time) > 0``.
    Filtering first would make Catalyst evaluate the parse twice per row
    (once in the pushed-down filter, once in the projection); a condition
    on an aggregate cannot be pushed down, so each text is parsed once.
    """
    return (
        readings.withColumn("window_start", floor_time(time_col, seconds))
        .groupBy("window_start", *keys)
        .agg(*state_aggs(), F.count(time_col).alias("_timed"))
        .where(F.col("_timed") > 0)
        .drop("_timed")
    )


def rollup_state(state: DataFrame, keys: list[str], seconds: int) -> DataFrame:
    """Combine finer window states into windows of ``seconds`` (a multiple of the finer length)."""
    return (
        state.withColumn("window_start", floor_time("window_start", seconds))
        .groupBy("window_start", *keys)
        .agg(*merge_aggs())
    )


def avg_speed_col() -> Column:
    return exact_mean("speed_sum", "speed_n", SPEED_SCALE)


def avg_index_col() -> Column:
    return exact_mean("index_sum", "index_n", INDEX_SCALE)


def flag_col(threshold: float = WINDOW_CRITICAL_ABOVE) -> Column:
    return window_flag(F.col("index_sum"), F.col("index_n"), threshold, INDEX_SCALE)


def finish_kpis(state: DataFrame, key: str = "zone", seconds: int = FIVE_MINUTES,
                threshold: float = WINDOW_CRITICAL_ABOVE) -> DataFrame:
    """KPI rows from a window state: the flat KPI table layout."""
    return state.select(
        F.col(key).alias(key),
        avg_speed_col().alias("avg_speed"),
        F.col("vehicles").alias("vehicle_count_total"),
        avg_index_col().alias("rolling_congestion_index"),
        flag_col(threshold).alias("critical_flag"),
        F.col("window_start"),
        add_seconds("window_start", seconds).alias("window_end"),
    )


def zone_kpis(readings: DataFrame, minutes: int = 5, threshold: float = WINDOW_CRITICAL_ABOVE,
              exact: bool = True) -> DataFrame:
    """Per zone and tumbling event-time window: mean speed, total vehicles, mean congestion, flag.

    Every row counts, repeats included; rows without a valid event time are
    left out.  Zones group by exact text and a null zone is its own group.
    ``rolling_congestion_index`` keeps its historical name but is the
    tumbling-window mean.  The flag is CRITICAL when the exact mean exceeds
    ``threshold``, else NORMAL (also when there is no index).

    ``exact=False`` averages the doubles as stored and compares that average
    with the threshold, which reproduces flags computed that way elsewhere
    (seven readings of 0.70 then average to 0.7000000000000001 and flag
    CRITICAL); the result can then depend on summation order.
    """
    seconds = minutes * 60
    if not exact:
        return _plain_kpis(readings, seconds, threshold)
    state = window_state(with_event_time(readings), ["zone"], seconds)
    return finish_kpis(state, "zone", seconds, threshold).select(*KPI_COLUMNS)


def _plain_kpis(readings: DataFrame, seconds: int, threshold: float) -> DataFrame:
    rows = with_event_time(readings).withColumn("window_start", floor_time("event_time", seconds))
    agg = rows.groupBy("window_start", "zone").agg(
        F.avg("avg_speed").alias("avg_speed"),
        F.sum("vehicle_count").alias("vehicle_count_total"),
        F.avg("congestion_index").alias("rolling_congestion_index"),
        F.count("event_time").alias("_timed"),
    ).where(F.col("_timed") > 0)
    flag = F.when(F.col("rolling_congestion_index") > F.lit(threshold), "CRITICAL").otherwise("NORMAL")
    return agg.select(
        "zone", "avg_speed", "vehicle_count_total", "rolling_congestion_index", flag.alias("critical_flag"),
        "window_start", add_seconds("window_start", seconds).alias("window_end"),
    )


def kpis_from_state(state: DataFrame, seconds: int = FIVE_MINUTES,
                    threshold: float = WINDOW_CRITICAL_ABOVE) -> DataFrame:
    return finish_kpis(state, "zone", seconds, threshold).select(*KPI_COLUMNS)


def kpi_changes(readings: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """The KPI rows that readings landed from ``cutoff`` on added or changed, with ``change``: insert or update.

    One pass sums the readings before and from the cutoff apart.  Means are
    compared as fractions of whole numbers, so rounding is never a change.
    """
    landed = with_event_time(readings).withColumn("_old", F.col("landed_at") < F.lit(cutoff).cast("timestamp"))
    parts = window_state(landed, ["zone", "_old"])
    state = parts.groupBy("window_start", "zone").agg(
        *merge_aggs(), *(F.sum(F.when(F.col("_old"), F.col(c))).alias(f"_old_{c}") for c in STATE_COLUMNS))

    def same_mean(total: str, count: str) -> Column:
        now, before = F.col(count), F.col(f"_old_{count}")
        wide = [F.col(c).cast("decimal(19,0)") for c in (total, f"_old_{count}", f"_old_{total}", count)]
        return F.when((now > 0) & (before > 0), wide[0] * wide[1] == wide[2] * wide[3]).otherwise(now == before)

    same = (same_mean("speed_sum", "speed_n") & same_mean("index_sum", "index_n")
            & F.col("vehicles").eqNullSafe(F.col("_old_vehicles")))  # the flag follows from the mean index
    change = F.when(F.col("_old_readings").isNull(), "insert").when(~same, "update")
    changed = state.withColumn("change", change).where("change is not null")
    end = add_seconds("window_start", FIVE_MINUTES)
    return changed.select(
        "zone", avg_speed_col().alias("avg_speed"), F.col("vehicles").alias("vehicle_count_total"),
        avg_index_col().alias("rolling_congestion_index"), flag_col().alias("critical_flag"), "window_start",
        end.alias("window_end"), "change")


def camera_kpis(readings: DataFrame, minutes: int = 5, threshold: float = WINDOW_CRITICAL_ABOVE) -> DataFrame:
    """Per camera and tumbling window: reading count, mean speed, total vehicles, mean congestion, flag."""
    seconds = minutes * 60
    state = window_state(with_event_time(readings), ["camera_id"], seconds)
    return state.select(
        "camera_id",
        "window_start",
        add_seconds("window_start", seconds).alias("window_end"),
        "readings",
        avg_speed_col().alias("avg_speed"),
        F.col("vehicles").alias("vehicle_count_total"),
        avg_index_col().alias("rolling_congestion_index"),
        flag_col(threshold).alias("critical_flag"),
    )


def hourly_congestion(readings: DataFrame) -> DataFrame:
    """Per zone and one-hour window: the mean congestion index of the readings themselves.

    Averaging the readings (not the 5-minute means) keeps every reading at
    the same weight.
    """
    return hourly_from_state(window_state(with_event_time(readings), ["zone"], ONE_HOUR))


def hourly_from_state(state: DataFrame) -> DataFrame:
    """Hourly congestion rows from hourly state."""
    return state.select(
        "zone",
        avg_index_col().alias("hourly_congestion"),
        "window_start",
        add_seconds("window_start", ONE_HOUR).alias("window_end"),
    ).select(*HOURLY_COLUMNS)


def sliding_kpis(readings: DataFrame, length_minutes: int = 15, step_minutes: int = 5) -> DataFrame:
    """Per zone, windows of ``length_minutes`` that start every ``step_minutes``.

    Readings are first aggregated into step-sized buckets (map-side
    combined); each bucket then feeds the ``length / step`` windows that
    cover it.  The fan-out happens on buckets, not on raw readings.
    """
    if length_minutes % step_minutes:
        raise ValueError("window length must be a multiple of the step")
    step, copies = step_minutes * 60, length_minutes // step_minutes
    buckets = window_state(with_event_time(readings), ["zone"], step)
    offsets = F.array(*[F.lit(i * step) for i in range(copies)])
    spread = buckets.withColumn("_back", F.explode(offsets)).withColumn(
        "window_start", add_seconds("window_start", -F.col("_back"))
    )
    state = spread.groupBy("window_start", "zone").agg(*merge_aggs())
    return state.select(
        "zone",
        "window_start",
        add_seconds("window_start", length_minutes * 60).alias("window_end"),
        "readings",
        avg_speed_col().alias("avg_speed"),
        F.col("vehicles").alias("vehicle_count_total"),
        avg_index_col().alias("avg_congestion"),
    )


def kpis_by_metadata_zone(readings: DataFrame, camera_zones: DataFrame, minutes: int = 5,
                          threshold: float = WINDOW_CRITICAL_ABOVE) -> DataFrame:
    """5-minute KPIs grouped by each camera's listed zone instead of the zone a reading names.

    A camera list that can be broadcast gives every reading its zone in place,
    and one row per window and zone is shuffled.  With a longer list, readings
    are first reduced to one row per camera and window, which the join then
    shuffles.  A camera without a metadata zone lands in the null group.
    """
    seconds = minutes * 60
    timed = with_event_time(readings)
    if is_small(camera_zones):
        placed = timed.join(F.broadcast(camera_zones), on="camera_id", how="left")
        state = window_state(placed, ["metadata_zone"], seconds).withColumnRenamed("metadata_zone", "zone")
    else:
        joined = window_state(timed, ["camera_id"], seconds).join(camera_zones, on="camera_id", how="left")
        state = joined.groupBy("window_start", F.col("metadata_zone").alias("zone")).agg(*merge_aggs())
    return finish_kpis(state, "zone", seconds, threshold).select(*KPI_COLUMNS)
