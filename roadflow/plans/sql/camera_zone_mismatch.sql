-- Readings whose zone text differs from their camera's listed zone.
WITH mz AS (
    SELECT camera_id, min(zone) AS metadata_zone
    FROM cameras
    WHERE zone IS NOT NULL
    GROUP BY camera_id
    HAVING count(DISTINCT zone) = 1
)
SELECT r.camera_id, mz.metadata_zone, r.zone AS reading_zone, count(*)::BIGINT AS readings
FROM camera_readings r JOIN mz ON r.camera_id = mz.camera_id
WHERE r.zone IS NOT NULL AND r.zone <> mz.metadata_zone
GROUP BY ALL
