"""From landed lines to the KPI table, run again after more lines arrive and after none do."""

from __future__ import annotations

from roadflow.operators.kpis import zone_kpis
from roadflow.plans import tables as t
from roadflow.schemas import READING_KEYS
from roadflow.session import run_dir
from roadflow.sources.lines import parse_lines
from roadflow.streaming import jobs, landing
from tests.conftest import data_dir


def test_kpis_follow_what_was_landed(spark):
    lines = t.lines(spark, data_dir("sf0.001"))
    source, out = run_dir(spark, "deliveries"), run_dir(spark, "landed")
    for part in ("record_seq % 2 = 0", "record_seq % 2 = 1", None):
        if part:
            lines.where(part).write.mode("append").parquet(source)
        got = sorted(map(str, jobs.landing_to_kpis(spark, source, out, max_files=9).collect()))
        arrived = spark.read.schema(lines.schema).parquet(source)
        assert got == sorted(map(str, zone_kpis(parse_lines(arrived)[0]).collect()))
    landed = landing.register_landed_readings(spark, "landed_again", f"{out}/raw")
    assert set(READING_KEYS) <= set(landed.columns) and landed.count() == parse_lines(lines)[0].count()


def test_landed_readings_last_beyond_the_session(spark):
    for folder in ("odd", "sf0.001"):
        raw = run_dir(spark, "landed")
        lines = t.lines(spark, data_dir(folder)).unionByName(spark.createDataFrame(
            [(-1, "made-up", n, None, x) for n, x in enumerate(['{"camera_id":"A"} x', '[{"zone":"B"}]', '{"zone":"C","zone":"D"}\t', '{"avg_speed":3}', "{}", "}"])],
            "record_seq long, source_file string, line_no int, landed_at timestamp, line string"))
        lines.write.option("timestampFormat", landing.LANDED_TIME_FORMAT).json(raw)
        landing.register_landed_readings(spark, "lasting_readings", raw)
        later = spark.newSession()
        later.conf.set("spark.sql.session.timeZone", "UTC")
        got = later.sql("SELECT * FROM lasting_readings")
        want = parse_lines(lines)[0]
        assert got.columns == want.columns and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
