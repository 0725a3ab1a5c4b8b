"""Jams against a plain search over jammed places, and connected components on small graphs."""

from __future__ import annotations

import datetime as dt

import pytest

from roadflow.operators.clusters import traffic_jams
from roadflow.operators.components import connected_components
from roadflow.plans import batch
from tests.conftest import data_dir, duck_for
from tests.rows import at, frame

JAMMED = """
WITH p AS (
    SELECT camera_id, min(latitude) AS latitude, min(longitude) AS longitude FROM cameras
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0.0 AND longitude = 0.0)
    GROUP BY camera_id HAVING count(DISTINCT (latitude, longitude)) = 1
)
SELECT floor(epoch(try_cast(timestamp AS TIMESTAMP)) / 3600)::BIGINT AS hour, floor(latitude::DECIMAL(16, 6) * 100)::BIGINT AS y,
       floor(longitude::DECIMAL(16, 6) * 100)::BIGINT AS x, round(avg(congestion_index), 9) AS mean
FROM camera_readings JOIN p USING (camera_id)
WHERE regexp_full_match(timestamp, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?') AND try_cast(timestamp AS TIMESTAMP) IS NOT NULL
GROUP BY ALL HAVING mean > 0.7
"""


def search(places: dict) -> list:
    """Jams found by walking from place to place."""
    left, found = set(places), []
    while left:
        reached, edge = set(), {min(left)}
        while edge:
            reached |= edge
            edge = {(h + a, y + b, x + c) for h, y, x in edge for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)} & left - reached
        left -= reached
        first, last = min(reached), max(reached)
        found.append((first[0], first[1] / 100, first[2] / 100, last[0] + 1, len({p[1:] for p in reached}), len(reached),
                      pytest.approx(max(places[p] for p in reached))))
    return sorted(found, key=lambda r: r[:3])


def rows(jams) -> list:
    def hour(t):
        return round(t.astimezone(dt.timezone.utc).timestamp() / 3600)

    return sorted(((hour(r.jam_start), r.first_lat, r.first_lon, hour(r.jam_end), *r[4:]) for r in jams.collect()), key=lambda r: r[:3])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jams_equal_a_plain_search(spark, folder):
    places = {(h, y, x): mean for h, y, x, mean in duck_for(data_dir(folder)).execute(JAMMED).fetchall()}
    assert places
    assert rows(batch.congestion_clusters(spark, data_dir(folder))) == search(places)


def test_jams_spread_over_corners_and_hours_but_not_over_gaps(spark):
    spots = {"A": (52.295, -0.005), "B": (52.305, 0.005), "C": (52.325, 0.005), "D": (-0.001, -179.999)}
    positions = spark.createDataFrame([(c, *p) for c, p in spots.items()], "camera_id string, latitude double, longitude double")
    seen = [("A", "08"), ("B", "09"), ("C", "09"), ("A", "11"), ("D", "08"), ("E", "08")]
    readings = frame(spark, [(c, f"2025-01-01 {h}:30:00", "Z", 1, 9.0, 0.9, None) for c, h in seen] + [("B", "2025-01-01 10:00:00", "Z", 1, 9.0, 0.7, None)])
    hour = round(at("2025-01-01 00:00:00").timestamp() / 3600)
    assert rows(traffic_jams(readings, positions)) == [
        (hour + 8, -0.01, -180.0, hour + 9, 1, 1, 0.9), (hour + 8, 52.29, -0.01, hour + 10, 2, 2, 0.9),
        (hour + 9, 52.32, 0.0, hour + 10, 1, 1, 0.9), (hour + 11, 52.29, -0.01, hour + 12, 1, 1, 0.9)]
    assert traffic_jams(readings.where("false"), positions).count() == 0


def test_components_of_chains_stars_and_repeated_links(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    links = spark.createDataFrame([*chain, *((7, i) for i in range(20, 60)), (7, 20), (3, 3)], "a long, b long")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {i: 100 for i in range(100, 141)} | {i: 7 for i in (7, *range(20, 60))}
