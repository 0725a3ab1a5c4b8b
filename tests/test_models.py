"""Forecast bands, stored percentiles and outages.  Delivered lines are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from roadflow.operators.shifts import hourly_by_zone_key
from roadflow.operators.sketches import weekly_percentiles
from roadflow.plans import batch, jobs
from roadflow.plans import tables as t
from roadflow.session import run_dir
from roadflow.sources.readings import timed
from roadflow.streaming.outages import read_outages, track_outages
from tests.conftest import data_dir


def test_regression_beats_last_week_and_knows_its_error(spark):
    folder = data_dir("sf0.1")
    found = batch.congestion_regression(spark, folder).toPandas()
    actual = hourly_by_zone_key(t.readings(spark, folder)).toPandas()
    assert len(found) == 7 * 24 * found["zone"].nunique() and found.notna().all(axis=None)
    both = found.merge(actual, on=["zone", "window_start"])
    assert 0.82 < both["value"].between(both["low"], both["high"]).mean() < 0.97
    last_week = actual.assign(window_start=actual["window_start"] + dt.timedelta(days=7)).rename(columns={"value": "naive"})
    both = both.merge(last_week, on=["zone", "window_start"])
    naive = (both["value"] - both["naive"]).abs().mean()
    assert (both["value"] - both["predicted"]).abs().mean() < naive and (both["high"] - both["low"]).mean() < 4 * naive


def test_regression_ignores_what_lands_later_and_takes_few_rows(spark):
    readings = t.readings(spark, data_dir("sf0.001"))
    day = dt.date(2026, 3, 25)
    from roadflow.operators.regression import next_day_congestion
    whole = next_day_congestion(readings, day, day)
    cut = next_day_congestion(readings.where(F.col("landed_at") < F.lit("2026-03-25").cast("timestamp")), day, day)
    assert sorted(map(str, whole.collect())) == sorted(map(str, cut.collect()))
    one = readings.where("zone is not null and congestion_index is not null and landed_at < '2026-03-20'").limit(1)
    assert next_day_congestion(one, day, day).where("low <= predicted and predicted <= high").count() == 24
    assert next_day_congestion(readings.where("false"), day, day).count() == 0


def test_sketches_merge_and_a_new_day_changes_only_its_week(spark):
    readings = t.readings(spark, data_dir("sf0.01"))
    path = f"{run_dir(spark, 'sketches')}/days"
    stored = jobs.add_speed_sketches(readings, path)
    assert stored.agg(F.max(F.size("sketch"))).first()[0] * 16 < 65_536
    before = {(r.zone, r.week_start): r for r in weekly_percentiles(stored).collect()}
    speeds = timed(readings).where("avg_speed is not null").groupBy("zone", F.to_date(F.date_trunc("week", "event_time")).alias("week")).agg(
        F.collect_list("avg_speed").alias("v")).collect()
    assert len(speeds) == len(before)
    for zone, week, values in speeds:
        row, v = before[zone, week], np.array(values)
        assert row.readings == len(v)
        for p in (50, 90, 99):
            assert (v <= row[f"p{p}"]).mean() >= p / 100 - 0.01 and (v >= row[f"p{p}"]).mean() >= 1 - p / 100 - 0.01
    day = readings.where("timestamp like '2026-03-10 %'").withColumn("avg_speed", F.lit(1.0))
    after = {(r.zone, r.week_start): r for r in weekly_percentiles(jobs.add_speed_sketches(day, path)).collect()}
    changed = {week for (zone, week), r in after.items() if before.get((zone, week)) != r}
    assert changed == {dt.date(2026, 3, 9)}


def test_outages_open_in_silence_close_on_return_and_bear_a_replay(spark):
    start = dt.datetime(2026, 3, 2)

    def lines(*rows):
        return spark.createDataFrame([(n, "f", n, start + dt.timedelta(hours=h), x) for n, (h, x) in enumerate(rows)],
                                     "record_seq long, source_file string, line_no int, landed_at timestamp, line string")

    base = run_dir(spark, "outages")
    apply = track_outages(f"{base}/outages", f"{base}/signs")

    def table():
        return sorted((r.camera_id, *((x - start).total_seconds() / 3600 if x else None for x in r[1:])) for r in read_outages(spark, f"{base}/outages").collect())

    apply(lines((0, '{"camera_id":"A"}'), (0, "HEARTBEAT B"), (1, "HEARTBEAT  C"), (6, "noise")), 0)
    assert table() == []
    second = lines((6.5, '{"camera_id":"B"}'), (7, "HEARTBEAT D\n"), (13, "HEARTBEAT B"))
    for batch_id in (1, 1):
        apply(second, batch_id)
        assert table() == [("A", 0, None), ("B", 0, 6.5), ("B", 6.5, 13)]
    apply(lines((14, "HEARTBEAT A"), (30, "")), 2)
    assert table() == [("A", 0, 14), ("A", 14, None), ("B", 0, 6.5), ("B", 6.5, 13), ("B", 13, None)]
