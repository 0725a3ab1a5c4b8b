"""Validating readings holds few of them in memory at a time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrameWriter

from roadflow.plans.jobs import validate_into
from roadflow.schemas import READINGS

CAMERAS = "camera_id string, zone string, latitude double, longitude double, installation_year int"
LANDED = dt.datetime(2026, 3, 2, 8, tzinfo=dt.timezone.utc)


def some_readings(spark):
    """Made-up readings; every third has no zone."""
    rows = [(f"C{i % 4}", "2026-03-02 07:55:00", None if i % 3 == 0 else "North", 5, 40.0, 0.2, "NORMAL", LANDED) for i in range(30)]
    return spark.createDataFrame(rows, READINGS).coalesce(1)


def test_validation_writes_both_outcomes_without_sorting(spark, tmp_path, monkeypatch):
    setting, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet

    def parquet(self, path, *args, **kwargs):
        seen.append(int(spark.conf.get(setting)))
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    before = spark.conf.get(setting)
    checked = validate_into(some_readings(spark), spark.createDataFrame([("C1", "North", 1.0, 1.0, 2000)], CAMERAS),
                            "validated_in_turn", "quarantined_in_turn", str(tmp_path / "checked"))
    assert seen[0] >= 2 and spark.conf.get(setting) == before
    assert checked.count() == 30 and spark.table("validated_in_turn").count() == checked.where("size(problems) = 0").count() > 0
