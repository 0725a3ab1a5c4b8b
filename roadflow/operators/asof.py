"""What was known about a zone when a reading landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.text import fold_name_udf
from roadflow.functions.time import add_seconds, floor_time
from roadflow.operators.joins import small_side
from roadflow.operators.kpis import FIVE_MINUTES, avg_index_col, flag_col, merge_aggs, state_aggs


def zone_keys(readings: DataFrame) -> DataFrame:
    """``zone, zone_key``: the folded name of every spelling, from the few distinct ones."""
    return readings.where("zone is not null").select("zone").distinct().withColumn("zone_key", fold_name_udf("zone"))


def with_zone_state(readings: DataFrame) -> DataFrame:
    """Every reading with its zone's mean congestion in the latest 5-minute arrival interval that had ended when it landed.

    Adds ``known_at`` (the end of that interval), ``zone_congestion`` and
    ``zone_flag``; all are null for a reading without a zone or without an
    earlier interval.  Spellings of a zone count together.  Neither a reading's
    own values nor anything that lands later plays a part, so models can be
    trained on the result without looking ahead.

    All readings of a zone that land in one interval see the same state, so
    the as-of lookup is made once for each zone and interval, on counts, and
    readings find it by equality: no zone's readings are ever sorted in one
    task, and a zone that holds a third of them is spread over its intervals.
    """
    landed = readings.withColumn("_at", floor_time("landed_at", FIVE_MINUTES))
    names = zone_keys(readings)
    counted = landed.where("zone is not null").groupBy("zone", "_at").agg(*state_aggs())
    state = counted.join(small_side(names), "zone").groupBy("zone_key", "_at").agg(*merge_aggs())
    known = F.when(F.col("index_n") > 0, F.struct(
        add_seconds("_at", FIVE_MINUTES).alias("known_at"), avg_index_col().alias("zone_congestion"), flag_col().alias("zone_flag")))
    earlier = Window.partitionBy("zone_key").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    state = state.select("zone_key", "_at", F.last(known, ignorenulls=True).over(earlier).alias("_known"))
    lookup = names.join(state, "zone_key").select(F.col("zone").alias("_zone"), F.col("_at").alias("_seen"), "_known")
    met = (F.col("zone") == F.col("_zone")) & (F.col("_at") == F.col("_seen"))
    return landed.join(small_side(lookup), met, "left").select(*readings.columns, "_known.*")
