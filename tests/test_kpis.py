"""Window KPIs, the critical flag and the event-time rules on hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from roadflow.functions.time import parse_event_time
from roadflow.operators import kpis, reports
from tests.rows import EDGE, frame


def _utc_naive(v):
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v


def _collect(df, *cols):
    rows = df.select(*cols).collect()
    return sorted(
        [tuple(_utc_naive(v) if isinstance(v, dt.datetime) else v for v in r) for r in rows],
        key=lambda r: tuple((v is None, str(v)) for v in r),
    )


def test_zone_kpis_edge_rows(spark):
    got = kpis.zone_kpis(frame(spark, EDGE))
    rows = {(r.zone, r.window_start.strftime("%m-%d %H:%M")): r for r in got.collect()}
    assert len(rows) == 6
    a = rows[("A", "01-01 10:00")]
    assert (a.avg_speed, a.vehicle_count_total, a.rolling_congestion_index, a.critical_flag) == (40.0, 30, 0.7, "NORMAL")
    b = rows[("B", "01-01 10:00")]
    assert (b.avg_speed, b.vehicle_count_total, b.critical_flag) == (20.0, 0, "CRITICAL")
    assert abs(b.rolling_congestion_index - 0.855) < 1e-12
    assert rows[("A", "01-01 10:05")].critical_flag == "CRITICAL"
    c = rows[("C", "01-01 11:00")]
    assert c.rolling_congestion_index is None and c.critical_flag == "NORMAL"
    assert rows[(None, "01-01 10:00")].critical_flag == "CRITICAL"
    assert rows[("B", "01-02 10:00")].vehicle_count_total == 7
    assert got.columns == ["zone", "avg_speed", "vehicle_count_total", "rolling_congestion_index",
                           "critical_flag", "window_start", "window_end"]
    ends = {(r.window_end - r.window_start).total_seconds() for r in got.collect()}
    assert ends == {300.0}


def test_exact_mean_at_the_threshold(spark):
    # Plain double averaging gives 0.7000000000000001 for both groups; the exact mean is 0.70.
    sevens = [("C", f"2025-01-01 10:00:0{i}", "Z", 1, 30.0, 0.70, "BUSY") for i in range(7)]
    triple = [("C", f"2025-01-01 11:00:0{i}", "Z", 1, 30.0, v, "BUSY") for i, v in enumerate([0.55, 0.56, 0.99])]
    got = kpis.zone_kpis(frame(spark, sevens + triple)).collect()
    assert [r.critical_flag for r in got] == ["NORMAL", "NORMAL"]
    assert all(r.rolling_congestion_index == 0.7 for r in got)


def test_plain_averaging_is_available(spark):
    # Seven made-up readings of 0.70 in one window.
    sevens = [("C", f"2025-01-01 10:00:0{i}", "Z", 1, 30.0, 0.70, "BUSY") for i in range(7)]
    df = frame(spark, sevens).coalesce(1)
    plain = kpis.zone_kpis(df, exact=False).collect()
    assert plain[0].rolling_congestion_index > 0.70
    assert plain[0].critical_flag == "CRITICAL"
    assert kpis.zone_kpis(df).collect()[0].critical_flag == "NORMAL"
    assert kpis.zone_kpis(df, exact=False).columns == kpis.zone_kpis(df).columns


def test_hourly_mean_is_over_readings(spark):
    got = kpis.hourly_congestion(frame(spark, EDGE)).where("zone = 'A'").collect()
    assert len(got) == 1
    assert abs(got[0].hourly_congestion - (0.60 + 0.80 + 0.71) / 3) < 1e-12


def test_parse_event_time_rules(spark):
    texts = ["2026-03-07 08:15:00", "2026-03-07 08:15:00.5", "2026-03-07 08:15:00.123456",
             "2026-02-30 08:00:00", "2026-03-07 25:10:00", "07/03/2026 08:15:00", "NaN", "", None,
             "1970-01-01 00:00:01", "2029-12-31 23:59:59.999999", "2026-03-07T08:15:00", "2026-03-07 08:15:00.1234567",
             " 2026-03-07 08:15:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_event_time("t").alias("ts"))
    got = {r.t: r.ts for r in df.collect()}
    valid = {"2026-03-07 08:15:00", "2026-03-07 08:15:00.5", "2026-03-07 08:15:00.123456",
             "1970-01-01 00:00:01", "2029-12-31 23:59:59.999999"}
    for t in texts:
        assert (got[t] is not None) == (t in valid), t
    back = df.where("ts IS NOT NULL").select("t", F.date_format("ts", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("b")).collect()
    for r in back:
        padded = r.t if "." in r.t else r.t + "."
        assert r.b == padded.ljust(26, "0")


def test_sliding_windows_cover_each_reading_three_times(spark):
    df = frame(spark, EDGE)
    got = kpis.sliding_kpis(df, 15, 5)
    assert got.agg(F.sum("readings")).first()[0] == 3 * 8
    starts = got.where("zone = 'A'").select("window_start").collect()
    assert all(r.window_start.minute % 5 == 0 for r in starts)


def test_reports_on_edge_rows(spark):
    df = frame(spark, EDGE)
    k = kpis.zone_kpis(df)
    top = reports.top_congested_zones(reports.congestion_by_hour_of_day(k), 5).collect()
    got = [(r.hour_of_day, r.zone, None if r.total_congestion is None else round(r.total_congestion, 9)) for r in top]
    assert got == [(10, "A", 1.41), (10, "B", 1.155), (10, None, 0.9), (11, "C", None)]
    speeds = reports.avg_speed_by_zone_events(df).collect()
    assert [(r.zone, r.avg_speed_zone) for r in speeds][-1] == (None, 45.0)
    assert {r.zone: r.avg_speed_zone for r in speeds} == {"A": 40.0, "B": 40.0, "C": 40.0, None: 45.0}
    hours = reports.vehicles_per_hour(k).collect()
    assert [r.vehicles for r in hours] == [36, 3, 7]


def test_top_k_ties_and_flag_parameter(spark):
    rows = []
    for z, n in [("Z1", 3), ("Z2", 2), ("Z3", 2), ("Z4", 1)]:
        rows += [("C", f"2025-01-01 {h:02d}:00:00", z, 1, 30.0, 0.9, None) for h in range(n)]
    rows += [("C", "2025-01-01 05:00:00", None, 1, 30.0, 0.9, None)] * 2
    k = kpis.zone_kpis(frame(spark, rows))
    got = [(r.zone, r.critical_events) for r in reports.critical_zone_counts(k, k=3).collect()]
    assert got == [("Z1", 3), ("Z2", 2), ("Z3", 2)]
    got4 = [(r.zone, r.critical_events) for r in reports.critical_zone_counts(k, k=4).collect()]
    assert got4[3] == (None, 1) or got4[3] == ("Z4", 1)
    assert got4[3] == ("Z4", 1)
    assert reports.critical_zone_counts(k, flag="Y").count() == 0


def test_results_do_not_depend_on_partitioning(spark):
    df = frame(spark, EDGE * 5)
    a = _collect(kpis.zone_kpis(df), "zone", "window_start", "avg_speed", "rolling_congestion_index", "critical_flag")
    b = _collect(kpis.zone_kpis(df.repartition(7)), "zone", "window_start", "avg_speed",
                 "rolling_congestion_index", "critical_flag")
    assert a == b


def test_plans_have_no_row_at_a_time_python(spark):
    df = frame(spark, EDGE)
    for plan in [kpis.zone_kpis(df), reports.daily_zone_summary(df), reports.hours_of_day_heatmap(df)]:
        text = plan._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
