"""Approximate statistics stay inside their error bounds; the forecast beats the naive one."""

from __future__ import annotations

import bisect
import datetime as dt

import pytest

from roadflow.plans import batch
from tests.conftest import data_dir, duck_for


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_speed_percentiles_rank_error(spark, folder):
    path = data_dir(folder)
    con = duck_for(path)
    speeds = {}
    for zone, s in con.execute("SELECT zone, avg_speed FROM camera_readings WHERE avg_speed IS NOT NULL").fetchall():
        speeds.setdefault(zone, []).append(s)
    for r in batch.speed_percentiles_by_zone(spark, path).collect():
        vals = sorted(speeds[r.zone])
        n = len(vals)
        assert r.readings == n
        assert r.p50 <= r.p90 <= r.p99
        for p, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            at_or_below = bisect.bisect_right(vals, v)
            at_or_above = n - bisect.bisect_left(vals, v)
            assert v in vals
            assert at_or_below >= (p - 0.01) * n and at_or_above >= (1 - p - 0.01) * n, (r.zone, p)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_cameras_bound(spark, folder):
    path = data_dir(folder)
    con = duck_for(path)
    exact = dict(
        ((h.replace(tzinfo=None), z), (n, c))
        for h, z, n, c in con.execute(
            r"""SELECT date_trunc('hour', try_cast(timestamp AS TIMESTAMP)) h, zone, count(*), count(DISTINCT camera_id)
                FROM camera_readings
                WHERE regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                  AND try_cast(timestamp AS TIMESTAMP) IS NOT NULL
                GROUP BY ALL"""
        ).fetchall()
    )
    got = batch.approx_distinct_cameras_by_zone_hour(spark, path).collect()
    assert len(got) == len(exact)
    for r in got:
        n, c = exact[(r.hour_bucket.astimezone(dt.timezone.utc).replace(tzinfo=None), r.zone)]
        assert r.readings == n
        assert abs(r.cameras - c) <= max(1, 0.05 * c)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_forecast_beats_same_hour_last_week(spark, folder):
    path = data_dir(folder)
    hourly = {(r.zone, r.window_start): r.hourly_congestion
              for r in batch.hourly_congestion(spark, path).collect() if r.hourly_congestion is not None}
    cut = batch.FORECAST_CUT
    pred = batch.congestion_forecast(spark, path).collect()
    test_rows = {k for k in hourly if cut <= k[1].astimezone(dt.timezone.utc) < cut + dt.timedelta(days=7)}
    assert {(r.zone, r.window_start) for r in pred} == test_rows
    assert all(r.predicted is not None for r in pred)
    err_model, err_naive = [], []
    for r in pred:
        week_before = (r.zone, r.window_start - dt.timedelta(days=7))
        if week_before in hourly:
            actual = hourly[(r.zone, r.window_start)]
            err_model.append(abs(r.predicted - actual))
            err_naive.append(abs(hourly[week_before] - actual))
    assert err_model
    assert sum(err_model) / len(err_model) <= sum(err_naive) / len(err_naive)


def test_sketch_option_stays_inside_the_bound(spark):
    from roadflow.operators.stats import approx_distinct_cameras
    from roadflow.plans import tables as t

    path = data_dir("sf0.01")
    exact = {(r.hour_bucket, r.zone): r.cameras for r in approx_distinct_cameras(t.readings(spark, path)).collect()}
    for r in approx_distinct_cameras(t.readings(spark, path), rsd=0.01).collect():
        c = exact[(r.hour_bucket, r.zone)]
        assert abs(r.cameras - c) <= max(1, 0.05 * c)
