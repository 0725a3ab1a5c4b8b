"""Delivered lines are parsed once, whatever is filtered afterwards."""

from __future__ import annotations

from roadflow.schemas import LINES
from roadflow.sources.lines import parse_lines
from roadflow.sources.readings import timed


def test_a_filter_on_event_time_does_not_parse_lines_again(spark, capsys):
    readings = timed(parse_lines(spark.createDataFrame([], LINES).union(spark.range(1).selectExpr(
        "id", "'made-up.json'", "1", "timestamp'2026-03-02'", "concat('{\"timestamp\": \"2026-03-02 07:55:00\", \"vehicle_count\": ', id, '}')")))[0])
    capsys.readouterr()
    readings.where("event_time > '2026-01-01'").explain()
    plan = capsys.readouterr().out
    assert "Generate explode(array(" in plan
    assert not [line for line in plan.splitlines() if "Filter" in line and "concat([, line" in line]
    assert [r.vehicle_count for r in readings.collect()] == [0]
