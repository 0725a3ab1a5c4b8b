"""Compaction of landed lines.  The lines are made up for the tests."""

from __future__ import annotations

import datetime as dt

from roadflow.plans import jobs
from roadflow.plans import tables as t
from roadflow.session import run_dir, use_utc
from roadflow.sinks import raw_zone
from roadflow.sources.lines import parse_lines
from tests.conftest import data_dir

NOON = dt.datetime(2026, 3, 2, 12)


def lines(spark, *rows):
    return spark.createDataFrame([(n, f"f{n}", n, NOON + dt.timedelta(days=day), text) for n, (day, text) in enumerate(rows)],
                                 "record_seq long, source_file string, line_no int, landed_at timestamp, line string")


def test_table_holds_every_line_in_any_session_and_a_rerun_changes_nothing(spark):
    given = t.lines(spark, data_dir("odd"))
    typed, bad = parse_lines(given)
    path = f"{run_dir(spark, 'compact')}/lines"
    for _ in range(2):
        raw_zone.compact_lines(given, path, "compacted_lines", "compacted_rejects")
        fresh = spark.newSession()
        use_utc(fresh)
        for table, want in (("compacted_lines", typed), ("compacted_rejects", bad)):
            found = fresh.table(table).drop("landing_date").select(*want.columns)
            assert sorted(map(str, found.collect())) == sorted(map(str, want.collect()))


def test_a_busy_date_is_split_and_other_dates_stay(spark, monkeypatch):
    monkeypatch.setattr(raw_zone, "FILE_TEXT_BYTES", 1000)
    path = f"{run_dir(spark, 'compact')}/it's lines"
    busy = [(0, '{"camera_id":"A"}')] * 200
    days = raw_zone.compact_lines(lines(spark, *busy, (1, "noise"), (2, "{}")), path, "split_lines", "split_rejects")
    report = [tuple(r) for r in raw_zone.compaction_report(days, "split_lines", "split_rejects").orderBy("landing_date").collect()]
    first = NOON.date()
    assert report == [(first, 200, 200, 0, 4), (first + dt.timedelta(1), 1, 0, 1, 0), (first + dt.timedelta(2), 1, 1, 0, 1)]
    raw_zone.compact_lines(lines(spark, (3, '{"zone":"B"}'), (3, "")), path, "split_lines", "split_rejects")
    assert spark.table("split_lines").count() == 202 and spark.table("split_rejects").count() == 2


def test_no_lines_give_empty_tables(spark):
    path = f"{run_dir(spark, 'compact')}/lines"
    days = raw_zone.compact_lines(lines(spark, (0, "{}")).where("false"), path, "no_lines", "no_rejects")
    assert raw_zone.compaction_report(days, "no_lines", "no_rejects").count() == 0 == spark.table("no_lines").count()


def test_job_reports_each_landing_date(spark):
    report = jobs.compact_raw_zone(spark, data_dir("sf0.001")).collect()
    assert sum(r.readings + r.rejected for r in report) == t.lines(spark, data_dir("sf0.001")).count()
