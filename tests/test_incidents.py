"""Incidents, alert timeliness, peers, change feed and curation, against plain Python on small tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from roadflow.functions.text import fold_name
from roadflow.operators import curation, incidents
from roadflow.operators.kpis import kpi_changes, zone_kpis
from roadflow.plans import jobs
from roadflow.plans import tables as t
from roadflow.session import run_dir
from tests.conftest import data_dir
from tests.rows import at, frame

FOLDERS = ["sf0.001", "odd"]


def test_one_zone_jumps_while_others_stay_level(spark):
    # Made-up hours: zone a (spelled two ways) jumps at 12:00; zones b and c stay level; at 13:00 b has too few readings.
    levels = {"a": [0.2, 0.2, 0.9], "b": [0.3, 0.3, 0.35], "c": [0.5, 0.5, 0.5]}
    rows = [("CAM1", f"2025-01-01 {10 + h}:0{i}:00", " A" if zone == "a" and i % 2 else zone, 1, 30.0, x, None)
            for zone, xs in levels.items() for h, x in enumerate(xs) for i in range(5)]
    rows += [("CAM1", "2025-01-01 13:00:00", "b", 1, 30.0, 1.0, None), ("CAM1", "no time", "b", 1, 30.0, 1.0, None)]
    got = incidents.zone_incident_windows(frame(spark, rows)).collect()
    assert [(r.zone, r.window_start.hour) for r in got] == [("a", 12)]
    assert [round(x, 9) for x in got[0][2:]] == [0.9, 0.2, 0.425, 0.4]


def test_alert_that_rises_late_and_falls(spark):
    def landed(second):
        return at("2025-01-01 10:05:00") + dt.timedelta(seconds=second)

    rows = [("CAM1", "2025-01-01 10:00:00", "A", 1, 30.0, 0.1, None, landed(-60)), ("CAM1", "2025-01-01 10:01:00", "A", 1, 30.0, 1.4, None, landed(-0.5)),
            ("CAM1", "2025-01-01 10:02:00", "A", 1, 30.0, 0.0, None, landed(9)), ("CAM1", "2025-01-01 10:02:00", "B", 1, 30.0, 0.2, None, landed(9))]
    (got,) = incidents.alert_timeliness(frame(spark, rows)).collect()
    assert (got.zone, got.delay_seconds, got.changes, got.critical_flag) == ("A", -1, 2, "NORMAL")


@pytest.mark.parametrize("folder", FOLDERS)
def test_last_state_of_alerts_is_the_flag(spark, folder):
    readings = t.readings(spark, data_dir(folder))
    alerts = incidents.alert_timeliness(readings).collect()
    critical = {(r.zone, r.window_start) for r in zone_kpis(readings).where("critical_flag = 'CRITICAL'").collect()}
    assert {(r.zone, r.window_start) for r in alerts if r.critical_flag == "CRITICAL"} == critical
    assert all((r.changes % 2 == 1) == (r.critical_flag == "CRITICAL") for r in alerts)


def test_peers_count_once(spark):
    rows = [("CAM1", "2025-01-01 10:00:00", "A", 1, 30.0, 0.9, None), ("CAM2", "2025-01-01 10:00:00", "A", 1, 30.0, 0.1, None),
            ("CAM2", "2025-01-01 10:01:00", "A", 1, 30.0, 0.3, None), ("CAM3", "2025-01-01 10:02:00", "A", 1, 30.0, 0.4, None),
            ("CAM4", "2025-01-01 10:02:00", "B", 1, 30.0, 0.4, None)]
    got = {r.camera_id: (r.comparisons, round(r.own_congestion, 9), round(r.peer_congestion, 9))
           for r in incidents.camera_peer_comparison(frame(spark, rows)).collect()}
    assert got == {"CAM1": (1, 0.9, 0.3), "CAM2": (1, 0.2, 0.65), "CAM3": (1, 0.4, 0.55)}


def test_finer_decimals_count(spark):
    early, late = dt.datetime(2025, 1, 1, 11), dt.datetime(2025, 1, 1, 13)
    readings = frame(spark, [("CAM1", "2025-01-01 10:00:00", "A", 0, 30.04, 0.704, None, early), ("CAM1", "2025-01-01 10:01:00", "A", 0, 30.0, 0.701, None, late),
                             ("CAM1", "2025-01-01 10:00:00", "B", 0, 30.0, 0.7004, None, early)])
    (row,) = kpi_changes(readings, dt.datetime(2025, 1, 1, 12)).collect()
    assert (row.zone, row.change, row.critical_flag) == ("A", "update", "CRITICAL")
    assert (row.avg_speed, row.rolling_congestion_index) == pytest.approx((30.02, 0.7025), abs=1e-12)
    assert {r.zone: r.critical_flag for r in zone_kpis(readings).collect()} == {"A": "CRITICAL", "B": "CRITICAL"}


@pytest.mark.parametrize("folder", FOLDERS)
def test_change_feed_turns_the_old_table_into_the_new(spark, folder):
    readings, cutoff = t.readings(spark, data_dir(folder)), dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)

    def rows(df):
        return {(r.zone, r.window_start): tuple(r)[1:5] for r in df.collect()}

    old, new = rows(zone_kpis(readings.where("landed_at < '2026-03-16'"))), rows(zone_kpis(readings))
    feed = kpi_changes(readings, cutoff)
    assert rows(feed) == {k: v for k, v in new.items() if k not in old or old[k] != v}
    assert all((r.change == "insert") == ((r.zone, r.window_start) not in old) for r in feed.collect())
    assert kpi_changes(readings, dt.datetime(2100, 1, 1)).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_curated_and_untimed_readings_are_all_distinct_readings(spark, folder):
    readings = t.readings(spark, data_dir(folder))
    name = f"curation_{folder.replace('.', '_')}"
    curated = jobs.curate_into(readings, name, f"{name}_untimed", run_dir(spark, "curation-test"))
    assert curated.count() + spark.table(f"{name}_untimed").count() == readings.distinct().count()
    zones = [r[0] for r in curated.select("zone").distinct().collect() if r[0] is not None]
    assert len({fold_name(z) for z in zones}) == len(zones)
    assert curated.where("vehicle_count < 0 or avg_speed > 300 or congestion_index > 1").count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_cameras_keep_their_best_supported_listing(spark, folder):
    cameras, readings = t.cameras(spark, data_dir(folder)), t.readings(spark, data_dir(folder))
    support = Counter((r.camera_id, fold_name(r.zone)) for r in readings.select("camera_id", "zone").collect() if r.zone is not None)
    listings = defaultdict(set)
    for r in cameras.collect():
        listings[r.camera_id].add(tuple(r))

    def place(listing):
        camera, zone, lat, lon, year = listing
        return (-support[camera, fold_name(zone)], year is None, -(year or 0), zone is None, zone or "", lat is None, lat or 0, lon is None, lon or 0)

    want = {c: (*min(own, key=place), len(own)) for c, own in listings.items() if c is not None}
    got = {r.camera_id: tuple(r)[:6] for r in curation.camera_dimension(cameras, readings).collect()}
    assert got == want
