"""Camera health and camera metadata reports.

Joins between readings and camera metadata first reduce the readings to
one row per camera (or per camera and key), so the join sees camera-grain
tables on both sides instead of every reading; a hot camera is reduced
map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.measures import INDEX_SCALE, exact_mean, scaled
from roadflow.functions.time import MICROS_PER_SECOND, micros_between
from roadflow.sources.cameras import listed_ids, usable_position
from roadflow.sources.readings import timed, with_event_time


def clock_skew(readings: DataFrame) -> DataFrame:
    """Per camera: how often event times run ahead of arrival, by how much, and how often
    they lag more than an hour behind it."""
    rows = timed(readings).where(F.col("camera_id").isNotNull())
    skew = micros_between("event_time", "landed_at")
    return rows.groupBy("camera_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(skew > 0).alias("ahead"),
        F.floor(F.max(F.when(skew > 0, skew)) / F.lit(MICROS_PER_SECOND)).cast("long").alias("max_ahead_seconds"),
        F.count_if(skew < -3600 * MICROS_PER_SECOND).alias("behind_over_1h"),
    )


def arrival_lateness(readings: DataFrame) -> DataFrame:
    """Readings per zone and lateness band (arrival minus event time), to size watermarks.

    Bands include their lower edge: no_time, ahead (< 0), 0-5m, 5-60m, 1-4h, 4h+.
    """
    late = micros_between("landed_at", "event_time")
    minute = 60 * MICROS_PER_SECOND
    band = (
        F.when(F.col("event_time").isNull(), "no_time")
        .when(late < 0, "ahead")
        .when(late < 5 * minute, "0-5m")
        .when(late < 60 * minute, "5-60m")
        .when(late < 240 * minute, "1-4h")
        .otherwise("4h+")
    )
    return with_event_time(readings).groupBy("zone", band.alias("band")).agg(F.count(F.lit(1)).alias("readings"))


def daily_activity(readings: DataFrame) -> DataFrame:
    """Per camera and UTC arrival day: readings, first and last arrival, distinct zone names used."""
    return (
        readings.where(F.col("camera_id").isNotNull())
        .groupBy("camera_id", F.to_date("landed_at").alias("landed_date"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
            F.count_distinct("zone").alias("zones"),
        )
    )


def top_cameras(readings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` cameras that counted the most vehicles (null last, ties by id), ranked 1 to ``k``."""
    per = readings.where(F.col("camera_id").isNotNull()).groupBy("camera_id").agg(
        F.sum("vehicle_count").alias("vehicles"), F.count(F.lit(1)).alias("readings")
    )
    order = [F.desc_nulls_last("vehicles"), F.asc("camera_id")]
    top = per.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "camera_id", "vehicles", "readings"
    )


def inventory_by_zone(cameras: DataFrame) -> DataFrame:
    """Per listed zone: distinct cameras, installation-year range (ignoring null and 0), and
    distinct cameras with a listing there that lacks a usable position."""
    year = F.when(F.col("installation_year") != 0, F.col("installation_year"))
    return cameras.groupBy("zone").agg(
        F.count_distinct("camera_id").alias("cameras"),
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
        F.count_distinct(F.when(~usable_position(), F.col("camera_id"))).alias("no_position"),
    )


def metadata_conflicts(cameras: DataFrame) -> DataFrame:
    """Cameras listed more than once, their distinct listings, zones, and whether listings disagree."""
    distinct_rows = cameras.groupBy(*cameras.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per = distinct_rows.groupBy("camera_id").agg(
        F.sum("_copies").alias("listings"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.array_sort(F.collect_set("zone")).alias("zones"),
    )
    return per.where(F.col("listings") >= 2).withColumn("conflicting", F.col("distinct_rows") > 1)


def silent_cameras(cameras: DataFrame, readings: DataFrame) -> DataFrame:
    """Listed cameras that sent no reading: listings and listed zones."""
    listed = cameras.where(F.col("camera_id").isNotNull()).groupBy("camera_id").agg(
        F.count(F.lit(1)).alias("listings"), F.array_sort(F.collect_set("zone")).alias("zones")
    )
    heard = readings.where(F.col("camera_id").isNotNull()).select("camera_id").distinct()
    return listed.join(heard, on="camera_id", how="left_anti")


def unknown_cameras(readings: DataFrame, cameras: DataFrame) -> DataFrame:
    """Camera ids that send readings but have no listing: readings, first and last arrival."""
    per = readings.where(F.col("camera_id").isNotNull()).groupBy("camera_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return per.join(listed_ids(cameras), on="camera_id", how="left_anti")


def zone_mismatch(readings: DataFrame, camera_zones: DataFrame) -> DataFrame:
    """Readings whose zone text differs from their camera's metadata zone, counted per pair."""
    per = readings.where(F.col("camera_id").isNotNull() & F.col("zone").isNotNull()).groupBy(
        "camera_id", "zone"
    ).agg(F.count(F.lit(1)).alias("readings"))
    joined = per.join(camera_zones, on="camera_id", how="inner")
    return joined.where(F.col("zone") != F.col("metadata_zone")).select(
        "camera_id", "metadata_zone", F.col("zone").alias("reading_zone"), "readings"
    )


def cell_number(coordinate: str, per_degree: int = 100) -> Column:
    """Which grid cell a coordinate lies in, counted from 0 degrees, by the six decimals as written."""
    return F.floor(F.col(coordinate).cast("decimal(16,6)") * F.lit(per_degree))


def geo_grid(readings: DataFrame, positions: DataFrame, cell_degrees: float = 0.01) -> DataFrame:
    """Readings and mean congestion per grid cell, placing each reading at its camera's position.

    Cells are taken on the six-decimal coordinates as written (decimal
    arithmetic), so 52.29 falls in cell 52.29, not 52.28.
    """
    per_camera = readings.where(F.col("camera_id").isNotNull()).groupBy("camera_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(scaled("congestion_index", INDEX_SCALE)).alias("_s"),
        F.count("congestion_index").alias("_c"),
    )
    per = round(1 / cell_degrees)

    def cell(c):
        return (cell_number(c, per) / F.lit(per)).cast("double")

    placed = per_camera.join(positions, on="camera_id", how="inner")
    agg = placed.groupBy(cell("latitude").alias("cell_lat"), cell("longitude").alias("cell_lon")).agg(
        F.sum("_n").alias("readings"), F.sum("_s").alias("_s"), F.sum("_c").alias("_c")
    )
    return agg.select("cell_lat", "cell_lon", "readings", exact_mean("_s", "_c", INDEX_SCALE).alias("avg_congestion"))
