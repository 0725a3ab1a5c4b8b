"""Sources and sinks: CSV formats, JDBC, keyed records, schema inference, merge, validation."""

from __future__ import annotations

import glob
import json
import os
import tempfile

from pyspark.sql import functions as F

from roadflow.operators import kpis
from roadflow.plans import batch, jobs
from roadflow.plans import tables as t
from roadflow.sinks.keyed import decode_keyed, encode_keyed
from roadflow.sources.lines import shape_issues
from tests.conftest import data_dir
from tests.rows import EDGE, frame


def _scratch():
    return tempfile.mkdtemp(prefix="roadflow-io-")


def _key(r):
    return (str(r.window_start), str(r.zone))


def _text(path):
    out = []
    for f in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(f, encoding="utf-8") as fh:
            out.append(fh.read())
    return out


def test_alert_export_format_and_rerun(spark):
    k = kpis.zone_kpis(frame(spark, EDGE))
    path = os.path.join(_scratch(), "alerts")
    first = sorted(map(tuple, jobs.export_critical_alerts(k, path).collect()), key=str)
    again = sorted(map(tuple, jobs.export_critical_alerts(k, path).collect()), key=str)
    assert first == again
    assert len(first) == k.where("critical_flag = 'CRITICAL'").count() == 3
    files = [x for x in _text(path) if x]
    lines = "".join(files).splitlines()
    assert lines[0] == "zone,avg_speed,vehicle_count_total,rolling_congestion_index,critical_flag,window_start,window_end"
    assert any(",2025-01-01T10:00:00.000Z,2025-01-01T10:05:00.000Z" in x for x in lines)
    assert any(x.startswith(",45.0,1,") for x in lines)
    assert jobs.export_critical_alerts(k, path, flag="Y").count() == 0


def test_report_export_quotes_everything(spark):
    report = batch.vehicles_per_hour(spark, data_dir("sf0.001"))
    path = os.path.join(_scratch(), "report")
    back = jobs.export_report(report, path)
    assert back.count() == report.count()
    text = "".join(_text(path)).splitlines()
    assert text[0] == '"hour_bucket","vehicles"'
    body = [x for x in text if x and not x.startswith('"hour_bucket"')]
    assert all(x.startswith('"') and x.endswith('"') and ' UTC","' in x for x in body)
    assert body[0][:30] == '"' + body[0][1:20] + '.000000 UTC"'[: 30 - 20]


def test_keyed_records_round_trip(spark):
    readings = t.readings(spark, data_dir("odd"))
    records = encode_keyed(readings)
    assert records.count() == readings.count()
    cols = [c for c in readings.columns if c != "landed_at"]
    decoded = decode_keyed(records)
    assert decoded.select(*cols).exceptAll(readings.select(*cols)).count() == 0
    assert readings.select(*cols).exceptAll(decoded.select(*cols)).count() == 0
    assert records.where(F.col("key").isNull()).count() == readings.where("camera_id IS NULL").count()


def test_publish_replaces_database_table(spark):
    k = kpis.zone_kpis(frame(spark, EDGE))
    k.write.mode("overwrite").saveAsTable("kpi_publish_test")
    db = _scratch()
    url = f"jdbc:derby:{db}/reporting;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    stale = k.limit(1).withColumn("zone", F.lit("stale"))
    stale.write.jdbc(url, "KPI_TEST", mode="overwrite", properties=props)
    jobs.publish_kpis(spark, "kpi_publish_test", url, "KPI_TEST", props)
    back = jobs.publish_kpis(spark, "kpi_publish_test", url, "KPI_TEST", props)
    second = back.collect()
    assert back.rdd.getNumPartitions() > 1
    assert sorted(second, key=_key) == sorted(k.collect(), key=_key)


def test_incremental_merge_equals_full_and_is_idempotent(spark):
    path = data_dir("odd")
    readings = t.readings(spark, path)
    cut = F.lit(jobs.MERGE_CUTOFF).cast("timestamp")
    base = _scratch()
    state, table = f"{base}/state", f"{base}/kpis"
    jobs.merge_batch(spark, readings.where(F.col("landed_at") < cut), "old", state, table)
    new = readings.where(F.col("landed_at") >= cut)
    once = jobs.merge_batch(spark, new, "new", state, table).collect()
    twice = jobs.merge_batch(spark, new, "new", state, table).collect()
    full = kpis.zone_kpis(readings).collect()
    assert sorted(once, key=_key) == sorted(full, key=_key) == sorted(twice, key=_key)


def test_shape_issues(spark):
    # Made-up delivery lines with one of each shape problem.
    lines = [
        '{"camera_id": "C", "timestamp": "t", "zone": "z", "vehicle_count": 1, "avg_speed": 2, '
        '"congestion_index": 0.5, "status": "NORMAL"}',
        '{"camera_id": null, "timestamp": "t", "zone": "z", "vehicle_count": "42", "avg_speed": 1.5, '
        '"status": "NORMAL", "diag": "x"}',
        '{"camera_id": "C", "timestamp": "t", "zone": 5, "vehicle_count": 4.0, "avg_speed": "1", '
        '"congestion_index": 1, "status": "NORMAL"}',
        "HEARTBEAT CAM1",
        "",
    ]
    df = spark.createDataFrame([(i, "f", i, None, x) for i, x in enumerate(lines)],
                               "record_seq long, source_file string, line_no int, landed_at timestamp, line string")
    got = sorted((r.line_no, r.issue) for r in shape_issues(df).collect())
    assert got == [
        (1, "extra:diag"), (1, "missing:congestion_index"), (1, "null:camera_id"), (1, "wrong_type:vehicle_count"),
        (2, "wrong_type:avg_speed"), (2, "wrong_type:vehicle_count"), (2, "wrong_type:zone"),
        (3, "not_object"), (4, "not_object"),
    ]


def test_reconciliation_is_consistent(spark):
    row = jobs.kpi_reconciliation(spark, data_dir("odd")).collect()
    assert len(row) == 1 and row[0].consistent
    assert row[0].critical_windows == row[0].alert_rows > 0


def test_landed_json_files_are_typed_like_delivered_lines(spark):
    from roadflow.sources.lines import read_landed_readings

    # Made-up landed records: one clean, one with a quoted number, one cut short.
    lines = [
        '{"camera_id": "CAM1", "timestamp": "2025-01-01 10:00:00", "zone": "Ostbr\\u00fccke", "vehicle_count": 3, '
        '"avg_speed": 30, "congestion_index": 0.5, "status": "NORMAL"}',
        '{"camera_id": "CAM2", "vehicle_count": "42", "avg_speed": 31.5}',
        '{"camera_id": "CAM3"',
    ]
    path = os.path.join(_scratch(), "landed")
    spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1).write.text(path)
    typed, bad = read_landed_readings(spark, path)
    rows = {r.camera_id: r for r in typed.collect()}
    assert rows["CAM1"].zone == "Ostbrücke" and rows["CAM1"].avg_speed == 30.0 and rows["CAM1"].vehicle_count == 3
    assert rows["CAM2"].vehicle_count is None and rows["CAM2"].avg_speed == 31.5
    assert [r.text for r in bad.collect()] == ['{"camera_id": "CAM3"']
