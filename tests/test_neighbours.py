"""The nearest cameras of each camera, in crowded and in lonely places."""

from __future__ import annotations

import numpy as np

from roadflow.operators import neighbours
from roadflow.sinks.tables import store


def scattered(seed=3):
    """Made-up positions: a crowded place, a loose one, some far away and some equal ones."""
    rng = np.random.default_rng(seed)
    crowd, town = rng.normal((52.3, 4.4), 0.0004, (150, 2)), rng.normal((52.4, 4.5), 0.05, (60, 2))
    far = np.array([(89.9, 10.0), (89.9, -170.0), (-89.0, 0.0), (0.0, 180.0), (0.0, -180.0), (10.0, 20.0)])
    return np.round(np.vstack([crowd, town, far, town[:5], far[:1]]), 6)


def positions_of(spark, places):
    return spark.createDataFrame([(f"C{i:05}", float(a), float(b)) for i, (a, b) in enumerate(places)], "camera_id string, latitude double, longitude double")


def test_nearest_cameras_equal_a_search_through_all(spark):
    places = scattered()
    lat, lon = np.radians(places).T
    half = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    distance = 2 * neighbours.EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(half, 1)))
    np.fill_diagonal(distance, np.inf)
    found = neighbours.nearest_cameras(positions_of(spark, places), 4).orderBy("camera_id", "rank").collect()
    assert len(found) == 4 * len(places) and all(r.camera_id != r.neighbour_id for r in found)
    assert np.allclose([r.distance_m for r in found], np.sort(distance, axis=1)[:, :4].ravel(), atol=0.011)
    assert neighbours.nearest_cameras(positions_of(spark, places[:3]), 4).count() == 6
    assert neighbours.nearest_cameras(positions_of(spark, places).where("false"), 4).count() == 0


def test_a_crowded_place_is_not_compared_with_all_of_itself(spark):
    places = np.round(np.random.default_rng(4).normal((52.3, 4.4), 0.0008, (4000, 2)), 7)
    spots = positions_of(spark, places).selectExpr(
        "latitude", "longitude", "array(camera_id) ids", "cos(radians(latitude)) * cos(radians(longitude)) x",
        "cos(radians(latitude)) * sin(radians(longitude)) y", "sin(radians(latitude)) z")
    assert neighbours._surroundings(store(spots, "camera-spots"), 5).count() < 300 * len(places)
