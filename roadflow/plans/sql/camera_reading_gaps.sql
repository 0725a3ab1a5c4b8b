-- Per camera, arrival gaps of more than an hour.
WITH d AS (SELECT DISTINCT camera_id, landed_at FROM camera_readings WHERE camera_id IS NOT NULL),
l AS (SELECT camera_id, lag(landed_at) OVER (PARTITION BY camera_id ORDER BY landed_at) AS gap_start,
             landed_at AS gap_end FROM d)
SELECT camera_id, gap_start, gap_end, ((epoch_us(gap_end) - epoch_us(gap_start)) // 1000000)::BIGINT AS gap_seconds
FROM l WHERE gap_start IS NOT NULL AND gap_end - gap_start > INTERVAL 60 MINUTE
