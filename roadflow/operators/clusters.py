"""Traffic jams that spread over neighbouring places."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.operators.cameras import cell_number
from roadflow.operators.components import connected_components
from roadflow.operators.joins import small_side
from roadflow.operators.kpis import ONE_HOUR, avg_index_col, flag_col, merge_aggs, window_state
from roadflow.sinks.tables import store
from roadflow.sources.readings import with_event_time

# A place in an hour is one whole number: the hour, then the cell's row, then its column, so that
# numbers sort by time, from south to north, and from west to east.  A step in any direction adds a constant.
_ROW = 1 << 18
_HOUR = 1 << 36
_MIDDLE = _ROW // 2  # cell 0 in both directions; rows and columns reach 1,310 degrees
_EARLIEST = 720_000  # days before 1970, which leaves room for the year 1


def traffic_jams(readings: DataFrame, positions: DataFrame) -> DataFrame:
    """Jams over 0.01-degree cells and clock hours, from readings placed at their camera's position.

    A cell is jammed in an hour when the mean congestion there is critical.
    Jammed cells that touch, at a side or corner, in the same or in consecutive
    hours belong to one jam.  Returns ``jam_start``, ``first_lat`` and
    ``first_lon`` (south and west edge of the southernmost, then westernmost,
    cell of its first hour), ``jam_end``, ``cells``, ``cell_hours`` and
    ``peak_congestion``.  Positions beyond 1,310 degrees are on no map and left out.

    Readings are reduced to camera hours before they meet the positions.  A
    jammed cell looks for neighbours by equality in 13 directions, and jams of
    any size grow together in a few distributed steps.
    """
    state = window_state(with_event_time(readings.where("camera_id is not null")), ["camera_id"], ONE_HOUR)
    row, column = (cell_number(c).cast("long") for c in ("latitude", "longitude"))
    cells = positions.select("camera_id", ((row + _MIDDLE) * _ROW + column + _MIDDLE).alias("cell")).where(
        row.between(1 - _MIDDLE, _MIDDLE - 2) & column.between(1 - _MIDDLE, _MIDDLE - 2))
    places = state.join(small_side(cells), "camera_id").groupBy("cell", "window_start").agg(*merge_aggs()).where(flag_col() == "CRITICAL")
    hour = F.floor(F.unix_seconds("window_start") / ONE_HOUR) + _EARLIEST * 24
    jammed = store(places.select((hour * _HOUR + F.col("cell")).alias("node"), "cell", avg_index_col().alias("congestion")), "jammed-places")

    steps = [h * _HOUR + i * _ROW + j for h in (0, 1) for i in (-1, 0, 1) for j in (-1, 0, 1)]
    ahead = F.explode(F.array(*(F.lit(s) for s in steps if s > 0)))
    links = jammed.select(F.col("node").alias("a"), ahead.alias("step")).select("a", (F.col("a") + F.col("step")).alias("b"))
    links = links.join(jammed.select(F.col("node").alias("b")), "b", "left_semi")
    jams = jammed.join(connected_components(links), "node", "left").withColumn("jam", F.coalesce("root", "node"))

    def start(node: str):
        return F.timestamp_seconds((F.shiftright(node, 36) - _EARLIEST * 24) * ONE_HOUR)

    per_cell = jams.groupBy("jam", "cell").agg(F.max("node").alias("last"), F.count("*").alias("hours"), F.max("congestion").alias("peak"))
    whole = per_cell.groupBy("jam").agg(
        F.max("last").alias("last"), F.count("*").alias("cells"), F.sum("hours").alias("cell_hours"), F.max("peak").alias("peak_congestion"))
    first = F.pmod("jam", F.lit(_HOUR))
    return whole.select(
        start("jam").alias("jam_start"), ((F.shiftright(first, 18) - _MIDDLE) / 100).alias("first_lat"),
        ((F.pmod(first, F.lit(_ROW)) - _MIDDLE) / 100).alias("first_lon"),
        F.timestamp_seconds(F.unix_seconds(start("last")) + ONE_HOUR).alias("jam_end"), "cells", "cell_hours", "peak_congestion")
