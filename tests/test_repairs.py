"""Edge cases of times, sums, delivered lines, validation and merges.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadflow.functions.time import parse_event_time
from roadflow.operators import reports
from roadflow.plans import jobs
from roadflow.sinks.tables import read_if_exists
from roadflow.sources.lines import with_variant
from tests.conftest import data_dir


def test_time_with_a_trailing_newline_is_no_time(spark):
    rows = spark.createDataFrame([("2026-03-07 08:15:00\n",), ("2026-03-07 08:15:00",)], "t string")
    assert [r[0] is None for r in rows.select(parse_event_time("t")).collect()] == [True, False]


def test_thirds_tie_with_a_whole(spark):
    day = dt.datetime(2026, 3, 7, 8)
    kpis = spark.createDataFrame([(day, "a", 1 / 3)] * 3 + [(day, "b", 1.0), (day, "c", None)],
                                 "window_start timestamp, zone string, rolling_congestion_index double")
    assert [r.zone for r in reports.top_congested_zones(reports.congestion_by_hour_of_day(kpis), 1).collect()] == ["a"]
    both = reports.top_congested_zones_by_date(kpis.unionByName(kpis.withColumn("window_start", F.expr("window_start + interval 1 day"))), 2)
    assert sorted((r.window_date.day, r.hour_of_day, r.zone) for r in both.collect()) == [(7, 8, "a"), (7, 8, "b"), (8, 8, "a"), (8, 8, "b")]


def test_only_whole_json_objects_count(spark):
    lines = {'{"a":1}': True, ' {"a":1} ': True, '{"a":1,"a":2}': True, '{"a":1} x': False, '{"a":1}{"b":2}': False,
             '{"a":1},{"b":2}': False, "[1]": False, "": False, '{"a":': False}
    rows = with_variant(spark.createDataFrame([(x,) for x in lines], "line string")).select("line", "_is_object")
    assert {r[0]: r[1] for r in rows.collect()} == lines


def test_validation_with_one_outcome(spark, tmp_path):
    from roadflow.plans import tables as t
    folder = data_dir("sf0.001")
    bad = t.readings(spark, folder).where("camera_id is null")
    rows = jobs.validate_into(bad, t.cameras(spark, folder), "only_good", "only_bad", f"{tmp_path}/checked")
    assert rows.count() == spark.table("only_bad").count() > 0 and spark.table("only_good").count() == 0


@pytest.mark.parametrize("cutoff", [dt.datetime(2000, 1, 1), dt.datetime(2100, 1, 1)])
def test_merge_with_an_empty_side(spark, cutoff):
    folder = data_dir("sf0.001")
    assert jobs.kpi_incremental_merge(spark, folder, cutoff).count() == jobs.etl_zone_kpis(spark, folder).count()


def test_a_missing_table_is_no_table(spark, tmp_path):
    assert read_if_exists(spark, f"{tmp_path}/none") is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part.parquet").write_text("not parquet")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        read_if_exists(spark, f"{tmp_path}/broken")
