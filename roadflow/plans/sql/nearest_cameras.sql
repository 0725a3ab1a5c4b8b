-- The five nearest other cameras of each camera with one usable position.
WITH p AS (
    SELECT camera_id, min(latitude) AS lat, min(longitude) AS lon
    FROM cameras
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0.0 AND longitude = 0.0)
    GROUP BY camera_id
    HAVING count(DISTINCT (latitude, longitude)) = 1
),
d AS (
    SELECT a.camera_id, b.camera_id AS neighbour_id,
           round(2 * 6371000 * asin(sqrt(least(1.0, sin(radians(b.lat - a.lat) / 2) ** 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))), 2) AS distance_m
    FROM p a JOIN p b ON a.camera_id <> b.camera_id
)
SELECT camera_id, (row_number() OVER (PARTITION BY camera_id ORDER BY distance_m, neighbour_id))::INT AS rank, neighbour_id, distance_m
FROM d QUALIFY rank <= 5
