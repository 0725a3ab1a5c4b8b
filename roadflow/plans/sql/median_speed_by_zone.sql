-- Exact median reading speed per zone.
SELECT zone, count(*)::BIGINT AS readings, median(avg_speed) AS median_speed
FROM camera_readings WHERE avg_speed IS NOT NULL GROUP BY zone
