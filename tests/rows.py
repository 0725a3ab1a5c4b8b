"""Small hand-made readings for edge-case tests (all values are invented for the tests)."""

from __future__ import annotations

import datetime as dt

from roadflow.schemas import READINGS

LANDED = dt.datetime(2025, 1, 1, 12, 0, tzinfo=dt.timezone.utc)

# Edge cases: window edges, missing fraction, null measures, null zone, a bad time.
EDGE = [
    ("CAM1", "2025-01-01 10:00:00", "A", 10, 30.0, 0.60, "NORMAL"),
    ("CAM1", "2025-01-01 10:04:59.999999", "A", 20, 50.0, 0.80, "BUSY"),
    ("CAM1", "2025-01-01 10:05:00.000000", "A", 5, 25.0, 0.71, "BUSY"),
    ("CAM2", "2025-01-01 10:01:00.5", "B", 0, 20.0, 0.85, "BUSY"),
    ("CAM2", "2025-01-01 10:02:00", "B", None, None, 0.86, "CRITICAL"),
    ("CAM2", "2025-01-02 10:00:00", "B", 7, 60.0, 0.30, "NORMAL"),
    ("CAM3", "2025-01-01 11:00:00", "C", 3, 40.0, None, None),
    ("CAM1", "not-a-time", "A", 99, 55.0, 0.99, "CRITICAL"),
    ("CAM4", "2025-01-01 10:00:00", None, 1, 45.0, 0.90, "CRITICAL"),
]


def frame(spark, rows, landed=LANDED):
    data = [(*r, r[7] if len(r) > 7 else landed) for r in rows]
    data = [d[:8] for d in data]
    return spark.createDataFrame(data, READINGS)


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
