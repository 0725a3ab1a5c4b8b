"""Next-day congestion by linear regression, with a band that says how sure the forecast is."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.time import iso_weekday
from roadflow.operators.asof import zone_keys
from roadflow.operators.joins import small_side
from roadflow.operators.kpis import ONE_HOUR, avg_index_col, merge_aggs, window_state
from roadflow.sinks.tables import store
from roadflow.sources.readings import with_event_time

FEATURES = ["_one", "_same_weekday", "_same_kind", "_same_hour", "_zone"]


def next_day_congestion(readings: DataFrame, first_day: dt.date, last_day: dt.date, band: tuple[float, float] = (0.05, 0.95)) -> DataFrame:
    """Hourly congestion of each zone for every day from ``first_day`` to ``last_day``, as foreseen at its start.

    Returns ``zone`` (all spellings together), ``window_start, predicted, low,
    high``: 24 rows for each day and zone with earlier readings.  Only readings
    that had landed before a day began are used for it.

    The features of an hour are the zone's other hours: their mean at the same
    weekday and hour, at that hour on the same kind of day (weekday or weekend),
    at that hour, and overall.  An hour's own value is left out of its features,
    so past hours look to the regression as the next day does.  ``low`` and
    ``high`` add the quantiles ``band`` of the zone's past errors.

    Readings are reduced once to hourly sums for each arrival date; each day
    combines those before it.  The regression of a day needs one aggregate of
    its rows, of which only the 5 x 5 sums of products reach the driver.
    """
    state = window_state(
        with_event_time(readings.where("zone is not null and congestion_index is not null")).withColumn("_landed", F.to_date("landed_at")),
        ["zone", "_landed"], ONE_HOUR)
    day = F.explode(F.sequence(F.greatest(F.lit(first_day), F.date_add("_landed", 1)), F.lit(last_day)))
    days = state.where(F.col("_landed") < F.lit(last_day)).withColumn("day", day).join(small_side(zone_keys(readings)), "zone")
    known = store(days.groupBy("day", F.col("zone_key").alias("zone"), "window_start").agg(*merge_aggs()), "known-hours")
    past = known.where(F.col("window_start") < F.col("day").cast("timestamp")).select("day", "zone", "window_start", avg_index_col().alias("value"))
    hours = F.explode(F.sequence(F.col("day").cast("timestamp"), F.col("day") + F.expr("INTERVAL 23 HOURS"), F.expr("INTERVAL 1 HOUR")))
    ahead = known.select("day", "zone").distinct().select("day", "zone", hours.alias("window_start"), F.lit(None).cast("double").alias("value"))

    rows = store(_features(past.unionByName(ahead)), "congestion-features")
    rows = rows.join(F.broadcast(_coefficients(rows)), "day", "left")
    fitted = sum((F.col(f) * F.col("weights")[i] for i, f in enumerate(FEATURES)), F.lit(0.0))
    rows = rows.withColumn("predicted", F.coalesce(fitted, "_zone", "level", F.lit(0.0)))
    errors = rows.where("value is not null").withColumn("_error", F.col("value") - F.col("predicted"))
    own = errors.groupBy("day", "zone").agg(F.percentile_approx("_error", list(band), 10_000).alias("_own"), F.count("*").alias("_n"))
    everywhere = errors.groupBy("day").agg(F.percentile_approx("_error", list(band), 10_000).alias("_any"))
    out = rows.where("value is null").join(own, ["day", "zone"], "left").join(F.broadcast(everywhere), "day", "left")
    error = F.coalesce(F.when(F.col("_n") >= 48, F.col("_own")), "_any", F.array(F.lit(0.0), F.lit(0.0)))
    return out.select("zone", "window_start", "predicted", (F.col("predicted") + F.least(error[0], F.lit(0.0))).alias("low"),
                      (F.col("predicted") + F.greatest(error[1], F.lit(0.0))).alias("high"))


def _features(rows: DataFrame) -> DataFrame:
    """Means over the other hours that are like each hour; where there are none, the next wider mean."""
    def others(*alike: Column) -> Column:
        group = Window.partitionBy("day", "zone", *alike)
        n = F.count("value").over(group) - F.col("value").isNotNull().cast("int")
        return F.when(n > 0, (F.sum("value").over(group) - F.coalesce("value", F.lit(0.0))) / n)

    weekday, hour = iso_weekday("window_start"), F.hour("window_start")
    means = rows.select("*", others(weekday, hour).alias("_a"), others(weekday >= 6, hour).alias("_b"), others(hour).alias("_c"), others().alias("_d"))
    return means.select(
        "day", "zone", "window_start", "value", F.lit(1.0).alias("_one"), F.coalesce("_a", "_b", "_c", "_d").alias("_same_weekday"),
        F.coalesce("_b", "_c", "_d").alias("_same_kind"), F.coalesce("_c", "_d").alias("_same_hour"), F.col("_d").alias("_zone"))


def _coefficients(rows: DataFrame, ridge: float = 1e-6) -> DataFrame:
    """``day, weights, level``: least squares for each day, from sums of products of the features."""
    sums = [F.sum(F.col(a) * F.col(b)) for i, a in enumerate(FEATURES) for b in [*FEATURES[i:], "value"]]
    found = rows.where("value is not null and _zone is not null").groupBy("day").agg(F.avg("value").alias("level"), F.array(*sums).alias("sums")).collect()
    out, n = [], len(FEATURES)
    for row in found:
        products, targets, given = np.zeros((n, n)), np.zeros(n), iter(row.sums)
        for i in range(n):
            for j in range(i, n):
                products[i, j] = products[j, i] = next(given)
            targets[i] = next(given)
        weights = np.linalg.solve(products + ridge * (1 + np.trace(products)) * np.eye(n), targets)
        out.append((row.day, weights.tolist(), row.level))
    return rows.sparkSession.createDataFrame(out, "day date, weights array<double>, level double")
