"""Distribution statistics per zone.

All of these are single aggregations with map-side partial results, so a
zone holding a third of all readings is reduced inside each input task
before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.functions.measures import SPEED_SCALE, scaled
from roadflow.functions.status import STATUSES, classify_status
from roadflow.functions.time import floor_time
from roadflow.sources.readings import timed


def status_counts_by_zone(readings: DataFrame) -> DataFrame:
    """Per zone: readings labelled exactly NORMAL, BUSY, CRITICAL, and all others (null, lower case)."""
    known = F.col("status").isin(*STATUSES)
    return readings.groupBy("zone").agg(
        *[F.count_if(F.col("status") == s).alias(s.lower()) for s in STATUSES],
        F.count_if(~F.coalesce(known, F.lit(False))).alias("other"),
    )


def status_mismatch_report(readings: DataFrame) -> DataFrame:
    """Per (zone, reported status, status implied by the index): readings and whether they agree."""
    computed = readings.withColumn("computed_status", classify_status("congestion_index"))
    return computed.groupBy("zone", "status", "computed_status").agg(
        F.count(F.lit(1)).alias("readings")
    ).withColumn("agrees", F.coalesce(F.col("status") == F.col("computed_status"), F.lit(False)))


def speed_congestion_correlation(readings: DataFrame) -> DataFrame:
    """Per zone, Pearson correlation of speed and congestion index over readings that have both.

    Null when there are fewer than two pairs or either column is constant
    (tested exactly with min = max rather than a floating-point variance).
    """
    pairs = readings.where(F.col("avg_speed").isNotNull() & F.col("congestion_index").isNotNull())
    agg = pairs.groupBy("zone").agg(
        F.count(F.lit(1)).alias("pairs"),
        # covariance over the product of deviations; try_divide keeps a constant column null
        F.try_divide(
            F.covar_samp("avg_speed", "congestion_index"),
            F.stddev_samp("avg_speed") * F.stddev_samp("congestion_index"),
        ).alias("_corr"),
        (F.min("avg_speed") < F.max("avg_speed")).alias("_sv"),
        (F.min("congestion_index") < F.max("congestion_index")).alias("_cv"),
    )
    ok = (F.col("pairs") >= 2) & F.col("_sv") & F.col("_cv")
    return agg.select("zone", "pairs", F.when(ok, F.col("_corr")).alias("correlation"))


def speed_percentiles_by_zone(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of speed per zone.

    ``percentile_approx`` keeps a mergeable quantile sketch per group; with
    the default accuracy the rank error is at most ``1/accuracy`` of the count.
    """
    rows = readings.where(F.col("avg_speed").isNotNull())
    agg = rows.groupBy("zone").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("avg_speed", [0.5, 0.9, 0.99], accuracy).alias("_p"),
    )
    return agg.select(
        "zone", "readings", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"), F.col("_p")[2].alias("p99")
    )


def median_speed_by_zone(readings: DataFrame) -> DataFrame:
    """Exact median speed per zone (mean of the two middle values for an even count).

    The exact ``median`` aggregate keeps a count per distinct value, which
    merges map-side and is bounded by the distinct speeds of a zone (speeds
    carry one decimal), not by the number of readings.
    """
    rows = readings.where(F.col("avg_speed").isNotNull())
    return rows.groupBy("zone").agg(
        F.count(F.lit(1)).alias("readings"),
        F.median("avg_speed").alias("median_speed"),
    )


def speed_histogram_by_zone(readings: DataFrame, width: float = 5.0) -> DataFrame:
    """Readings per zone and speed bin of ``width``; a bin starts at a multiple of ``width``.

    The bin is found on the one-decimal value as written (scaled integers),
    so 45.0 lands in bin 45 and 44.9 in bin 40.
    """
    w = round(width * SPEED_SCALE)
    s = scaled("avg_speed", SPEED_SCALE)
    bin_start = (F.floor(s / F.lit(w)) * F.lit(w) / F.lit(SPEED_SCALE)).cast("double")
    rows = readings.where(F.col("avg_speed").isNotNull())
    return rows.groupBy("zone", bin_start.alias("bin_start")).agg(F.count(F.lit(1)).alias("readings"))


def approx_distinct_cameras(readings: DataFrame, rsd: float | None = None) -> DataFrame:
    """Per zone and UTC hour: readings, and distinct cameras reporting.

    By default the distinct count is computed in two aggregation levels:
    (hour, zone, camera) first, with map-side combining, then per (hour,
    zone).  A zone-hour sees at most a few thousand cameras, and the
    partial aggregate ships one small row per camera, while a HyperLogLog++
    sketch ships a fixed buffer per group and task (about 13 KB at 1%
    error), which on a large cluster outweighs the rows it replaces.  The
    exact count meets any accuracy bound.  Pass ``rsd`` to use the sketch
    instead, for groups with very many distinct cameras.
    """
    rows = timed(readings).withColumn("hour_bucket", floor_time("event_time", 3600))
    if rsd is not None:
        return rows.groupBy("hour_bucket", "zone").agg(
            F.count(F.lit(1)).alias("readings"),
            F.approx_count_distinct("camera_id", rsd).alias("cameras"),
        )
    per_camera = rows.groupBy("hour_bucket", "zone", "camera_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_camera.groupBy("hour_bucket", "zone").agg(
        F.sum("_n").alias("readings"),
        F.count("camera_id").alias("cameras"),
    )
