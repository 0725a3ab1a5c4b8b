-- Camera ids that send readings but are not listed.
SELECT camera_id, count(*)::BIGINT AS readings, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM camera_readings
WHERE camera_id IS NOT NULL AND camera_id NOT IN (SELECT camera_id FROM cameras)
GROUP BY camera_id
