"""Clean reading rows and one listing per camera."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.status import classify_status
from roadflow.functions.text import fold_name_udf
from roadflow.functions.time import parse_event_time
from roadflow.operators.joins import small_side
from roadflow.operators.quality import MAX_SPEED


def common_spellings(readings: DataFrame) -> DataFrame:
    """``spelling, zone_name``: for every spelling of a zone, the commonest one of the same folded name."""
    spelled = readings.where("zone is not null").groupBy(F.col("zone").alias("spelling")).agg(F.count("*").alias("n"))
    spelled = spelled.withColumn("zone_key", fold_name_udf("spelling"))
    best = spelled.groupBy("zone_key").agg(F.min(F.struct(-F.col("n"), "spelling"))["spelling"].alias("zone_name"))
    return spelled.join(best, "zone_key").select("spelling", "zone_name")


def curate(distinct_readings: DataFrame) -> DataFrame:
    """Distinct readings that have an event time, typed, with one spelling per zone and impossible measures removed.

    A status follows from the congestion index that is left; the camera's own
    label plays no part.  ``distinct_readings`` is read twice, so it should be
    a stored table.
    """
    names = small_side(common_spellings(distinct_readings))
    rows = distinct_readings.withColumn("timestamp", parse_event_time("timestamp")).where("timestamp is not null")
    rows = rows.join(names, F.col("zone") == F.col("spelling"), "left")
    index = F.when(F.col("congestion_index").between(0, 1), F.col("congestion_index"))
    return rows.select(
        "camera_id", "timestamp", F.col("zone_name").alias("zone"),
        F.when(F.col("vehicle_count") >= 0, F.col("vehicle_count")).alias("vehicle_count"),
        F.when(F.col("avg_speed").between(0, MAX_SPEED), F.col("avg_speed")).alias("avg_speed"),
        index.alias("congestion_index"), classify_status(index).alias("status"), "landed_at")


def camera_dimension(cameras: DataFrame, readings: DataFrame) -> DataFrame:
    """One listing per camera: the one whose zone most of the camera's readings name.

    Ties go to the latest installation year, then the first zone, then the
    smallest position.  Readings are counted per camera and zone before they
    meet the listings, so a busy camera brings a few rows.
    """
    listings = cameras.where("camera_id is not null").distinct().withColumn("zone_key", fold_name_udf("zone"))
    named = readings.where("camera_id is not null and zone is not null").groupBy("camera_id", "zone").agg(F.count("*").alias("n"))
    support = named.groupBy("camera_id", fold_name_udf("zone").alias("zone_key")).agg(F.sum("n").alias("supporting_readings"))
    own = Window.partitionBy("camera_id")
    order = own.orderBy(F.desc("supporting_readings"), F.desc_nulls_last("installation_year"),
                        *(F.asc_nulls_last(c) for c in ("zone", "latitude", "longitude")))
    ranked = listings.join(support, ["camera_id", "zone_key"], "left").fillna(0, ["supporting_readings"])
    ranked = ranked.select("*", F.count("*").over(own).alias("listings"), F.row_number().over(order).alias("place"))
    return ranked.where("place = 1").select(*cameras.columns, "listings", "supporting_readings")
