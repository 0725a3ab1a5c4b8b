"""Streaming jobs on made-up delivery files that arrive one at a time."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from roadflow.schemas import LINES
from roadflow.streaming import jobs as sj

UTC = dt.timezone.utc


def _line(ts: str, index: float, zone: str = "Z", count: int = 1) -> str:
    # A made-up camera record.
    return json.dumps({"camera_id": "CAM1", "timestamp": ts, "zone": zone, "vehicle_count": count,
                       "avg_speed": 30.0, "congestion_index": index, "status": "NORMAL"})


class Feed:
    """A source folder that receives one delivery file per call."""

    def __init__(self, spark):
        self.spark = spark
        self.base = tempfile.mkdtemp(prefix="roadflow-stream-")
        self.source = os.path.join(self.base, "source")
        os.makedirs(self.source)
        self.out = os.path.join(self.base, "out")
        self.seq = 0

    def deliver(self, lines: list[str], landed: dt.datetime) -> None:
        self.seq += 1
        rows = [(self.seq * 1000 + i, f"landing/f{self.seq}.json", i + 1, landed, x) for i, x in enumerate(lines)]
        tmp = os.path.join(self.base, f"tmp{self.seq}")
        self.spark.createDataFrame(rows, LINES).coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        target = os.path.join(self.source, f"{self.seq:04d}.parquet")
        os.rename(os.path.join(tmp, part), target)
        os.utime(target, (1_700_000_000 + self.seq, 1_700_000_000 + self.seq))


def _late_feed(spark) -> Feed:
    feed = Feed(spark)
    day = "2025-01-01"
    feed.deliver([_line(f"{day} 10:01:00", 0.5), _line(f"{day} 10:02:00", 0.5)], dt.datetime(2025, 1, 1, 10, 5, tzinfo=UTC))
    feed.deliver([_line(f"{day} 15:00:00", 0.5)], dt.datetime(2025, 1, 1, 15, 1, tzinfo=UTC))
    feed.deliver([_line(f"{day} 15:01:00", 0.5)], dt.datetime(2025, 1, 1, 15, 2, tzinfo=UTC))
    feed.deliver([_line(f"{day} 10:03:00", 0.5), _line(f"{day} 12:00:00", 0.5)],
                 dt.datetime(2025, 1, 1, 15, 3, tzinfo=UTC))
    return feed


def test_update_stream_keeps_every_late_reading(spark):
    feed = _late_feed(spark)
    rows = sj.stream_zone_kpis(spark, feed.source, feed.out, max_files=1).collect()
    got = sorted((r.window_start.astimezone(UTC).strftime("%H:%M"), r.vehicle_count_total) for r in rows)
    assert got == [("10:00", 3), ("12:00", 1), ("15:00", 2)]


def test_append_stream_drops_readings_behind_the_watermark(spark):
    feed = _late_feed(spark)
    rows = sj.stream_append_zone_kpis(spark, feed.source, feed.out, max_files=1).collect()
    got = sorted((r.window_start.astimezone(UTC).strftime("%H:%M"), r.vehicle_count_total) for r in rows)
    assert got == [("10:00", 2)]


def test_alert_table_removes_windows_that_fall_back(spark):
    feed = Feed(spark)
    landed = dt.datetime(2025, 1, 1, 11, 0, tzinfo=UTC)
    feed.deliver([_line("2025-01-01 10:00:00", 0.90), _line("2025-01-01 10:10:00", 0.95)], landed)
    first = sj.stream_critical_alerts(spark, feed.source, feed.out).collect()
    assert len(first) == 2
    feed.deliver([_line("2025-01-01 10:01:00", 0.10), _line("2025-01-01 10:02:00", 0.10)], landed)
    after = sj.stream_critical_alerts(spark, feed.source, feed.out).collect()
    assert [r.window_start.astimezone(UTC).strftime("%H:%M") for r in after] == ["10:10"]


def test_landing_is_exactly_once_across_restarts(spark):
    feed = Feed(spark)
    landed = dt.datetime(2025, 1, 1, 11, 0, 0, 123456, tzinfo=UTC)
    odd = ["", "HEARTBEAT CAM1", '{"camera_id": "CAM1"', '{"zone":"Ostbr\\u00fccke"}', '{"zone":"Ostbrücke"}']
    feed.deliver([_line("2025-01-01 10:00:00", 0.5)] + odd, landed)
    assert sj.land_reading_stream(spark, feed.source, feed.out).count() == 6
    assert sj.land_reading_stream(spark, feed.source, feed.out).count() == 6
    feed.deliver([_line("2025-01-01 10:00:00", 0.5)], landed)
    rows = sj.land_reading_stream(spark, feed.source, feed.out).collect()
    assert len(rows) == 7
    assert sorted(r.line for r in rows) == sorted([_line("2025-01-01 10:00:00", 0.5)] * 2 + odd)
    assert {r.landed_at.replace(tzinfo=None) for r in rows} == {landed.replace(tzinfo=None)}
