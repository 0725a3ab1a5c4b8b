"""Cameras near each other."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.measures import exact_sum
from roadflow.operators.joins import small_side
from roadflow.operators.kpis import ONE_HOUR, avg_index_col, window_state
from roadflow.sinks.tables import store
from roadflow.sources.readings import with_event_time

EARTH_RADIUS_M = 6_371_000
_FINEST_M = 0.25  # width of the smallest cubes; it doubles from level to level
_WIDEST = 25  # the level whose cubes are wider than the globe's radius, so that adjacent ones hold everything
_SPOTS_IN_TASK = 2000


def great_circle(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Distance in metres between two positions in degrees, on a sphere, rounded to centimetres."""
    a, b = F.radians(lat), F.radians(other_lat)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(other_lon - lon) / 2), 2)
    return F.round(2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(half, F.lit(1.0)))), 2)


def nearest_cameras(positions: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest other cameras of each camera (``camera_id, latitude, longitude``), or all if there are fewer.

    Returns ``camera_id, rank`` (from 1), ``neighbour_id, distance_m``; ties go
    to the smaller id.

    Positions lie in cubes around the globe.  Each looks into its own and the
    adjacent cubes, of a width that suits how crowded its surroundings are, so
    the comparisons grow with the number of cameras however close they stand.
    A position offers only its ``k + 1`` first ids.
    """
    spots = positions.groupBy("latitude", "longitude").agg(F.slice(F.sort_array(F.collect_set("camera_id")), 1, k + 1).alias("ids"))
    a, b = F.radians("latitude"), F.radians("longitude")
    spots = store(spots.select("*", (F.cos(a) * F.cos(b)).alias("x"), (F.cos(a) * F.sin(b)).alias("y"), F.sin(a).alias("z")), "camera-spots")
    distance = great_circle(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    met = _surroundings(spots, k).select("latitude", "longitude", distance.alias("distance_m"), F.explode("ids").alias("id"))
    order = Window.partitionBy("latitude", "longitude").orderBy("distance_m", "id")
    best = met.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    placed = best.groupBy("latitude", "longitude").agg(F.sort_array(F.collect_list(F.struct("distance_m", "id"))).alias("near"))
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("camera_id")), 1, k)
    pairs = positions.join(placed, ["latitude", "longitude"]).select("camera_id", F.posexplode(others).alias("at", "other"))
    return pairs.select("camera_id", (F.col("at") + 1).alias("rank"), F.col("other.id").alias("neighbour_id"), "other.distance_m")


def _width(level: Column) -> Column:
    return _FINEST_M * F.pow(F.lit(2.0), level)


def _cube(level: Column) -> Column:
    """The cube of a level that holds the position ``x, y, z``; a cube of one level consists of eight of the level below."""
    return F.array(*(F.floor(F.col(c) * EARTH_RADIUS_M / _width(level)) for c in "xyz"))


def _surroundings(spots: DataFrame, k: int) -> DataFrame:
    """Each position beside the positions (``lat, lon, ids``) among which its ``k`` nearest other cameras are.

    If a cube holds more than ``k`` cameras, the nearest of each are within its
    diagonal, which is shorter than two widths.  So a position looks around in
    cubes twice as wide as its smallest one with that many.
    """
    parts = spots.count() // _SPOTS_IN_TASK + 1  # set here, since the rows multiply only after the shuffle
    levels = F.explode(F.sequence(F.lit(0), F.lit(_WIDEST - 1))).alias("level")
    own = spots.repartition(parts, "latitude", "longitude").select("latitude", "longitude", "x", "y", "z", F.size("ids").alias("n"), levels)
    own = own.select("latitude", "longitude", "level", "n", _cube(F.col("level")).alias("cube"))
    held = own.groupBy("level", "cube").agg(F.sum("n").alias("held"))
    too_few = own.hint("merge").join(held, ["level", "cube"]).groupBy("latitude", "longitude").agg(F.count_if(F.col("held") <= k).alias("too_few"))
    level = F.least(F.col("too_few") + 1, F.lit(_WIDEST)).cast("int").alias("level")
    asking = store(spots.drop("ids").join(too_few, ["latitude", "longitude"]).select("latitude", "longitude", "x", "y", "z", level), "camera-surroundings")

    used = [r.level for r in asking.select("level").distinct().collect()]
    steps = F.array(*(F.array(*map(F.lit, (i, j, h))) for i in (-1, 0, 1) for j in (-1, 0, 1) for h in (-1, 0, 1)))
    looking = asking.select("*", _cube(F.col("level")).alias("own"), F.explode(steps).alias("step"))
    looking = looking.withColumn("cube", F.zip_with("own", "step", lambda c, s: c + s)).drop("own", "step")
    cells = spots.select("*", F.explode(F.array(*map(F.lit, used)).cast("array<int>")).alias("level")).select(
        "level", _cube(F.col("level")).alias("cube"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "ids",
        *(F.col(c).alias(f"other_{c}") for c in "xyz"))
    met = looking.repartition(parts, "level", "cube").join(cells.repartition(parts, "level", "cube"), ["level", "cube"])
    gap = EARTH_RADIUS_M * F.sqrt(sum(F.pow(F.col(c) - F.col(f"other_{c}"), 2) for c in "xyz"))
    # Half a diagonal of the wider cubes, and some centimetres for distances that are equal when rounded.
    return met.where((F.col("level") == _WIDEST) | (gap < 0.8661 * _width(F.col("level")) + 0.03))


def fill_outages(readings: DataFrame, positions: DataFrame, start: dt.datetime, end: dt.datetime, k: int = 5) -> DataFrame:
    """Hourly congestion of every placed camera from ``start`` up to ``end`` (both full hours), without missing rows.

    ``source`` says where ``congestion`` comes from: ``own`` is the mean of the
    camera's readings in that hour; where it has none, ``neighbours`` is the
    mean of what its ``k`` nearest cameras measured themselves.  Where these
    have nothing either, both columns are null.  Filled values never fill others.

    Readings are reduced to camera hours first.  A camera's own hours, those its
    neighbours lend and the empty series then meet in one aggregation.
    """
    hour, value = F.col("window_start").alias("hour_start"), avg_index_col()
    state = window_state(with_event_time(readings.where("camera_id is not null")), ["camera_id"], ONE_HOUR)
    inside = (F.col("window_start") >= F.lit(start)) & (F.col("window_start") < F.lit(end)) & (F.col("index_n") > 0)
    measured = state.where(inside).join(small_side(positions.select("camera_id")), "camera_id")
    own = store(measured.select("camera_id", hour, value.alias("own")), "camera-hours")
    near = nearest_cameras(positions, k).select(F.col("camera_id").alias("to"), F.col("neighbour_id").alias("camera_id"))
    lent = own.join(small_side(near), "camera_id").select(F.col("to").alias("camera_id"), "hour_start", F.col("own").alias("lent"))
    hours = F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 hour"))).alias("hour_start")
    series = positions.select("camera_id", hours).where(F.col("hour_start") < F.lit(end))
    rows = series.unionByName(own, allowMissingColumns=True).unionByName(lent, allowMissingColumns=True)
    filled = rows.groupBy("camera_id", "hour_start").agg(F.max("own").alias("own"), (exact_sum("lent") / F.count("lent")).alias("lent"))
    source = F.when(F.col("own").isNotNull(), "own").when(F.col("lent").isNotNull(), "neighbours")
    return filled.select("camera_id", "hour_start", F.coalesce("own", "lent").alias("congestion"), source.alias("source"))
