-- Per camera and arrival day: readings, first and last arrival, zone names used.
SELECT camera_id, (landed_at AT TIME ZONE 'UTC')::DATE AS landed_date, count(*)::BIGINT AS readings,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       count(DISTINCT zone)::BIGINT AS zones
FROM camera_readings WHERE camera_id IS NOT NULL GROUP BY ALL
