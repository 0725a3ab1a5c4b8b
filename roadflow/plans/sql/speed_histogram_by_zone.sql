-- Readings per zone and 5-unit speed bin.
SELECT zone, (floor(round(avg_speed * 10) / 50) * 5)::DOUBLE AS bin_start, count(*)::BIGINT AS readings
FROM camera_readings WHERE avg_speed IS NOT NULL
GROUP BY zone, floor(round(avg_speed * 10) / 50) * 5
