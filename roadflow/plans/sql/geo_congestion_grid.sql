-- Readings and mean congestion per 0.01-degree cell at the camera's listed position.
WITH p AS (
    SELECT camera_id, min(latitude) AS latitude, min(longitude) AS longitude
    FROM cameras
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0.0 AND longitude = 0.0)
    GROUP BY camera_id
    HAVING count(DISTINCT (latitude, longitude)) = 1
)
SELECT (floor(p.latitude::DECIMAL(16, 6) * 100) / 100)::DOUBLE AS cell_lat,
       (floor(p.longitude::DECIMAL(16, 6) * 100) / 100)::DOUBLE AS cell_lon,
       count(*)::BIGINT AS readings, avg(r.congestion_index) AS avg_congestion
FROM camera_readings r JOIN p ON r.camera_id = p.camera_id
GROUP BY 1, 2
