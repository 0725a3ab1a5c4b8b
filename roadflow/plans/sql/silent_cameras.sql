-- Listed cameras that sent no reading.
SELECT camera_id, count(*)::BIGINT AS listings, list_sort(list_distinct(list(zone))) AS zones
FROM cameras
WHERE camera_id NOT IN (SELECT camera_id FROM camera_readings WHERE camera_id IS NOT NULL)
GROUP BY camera_id
