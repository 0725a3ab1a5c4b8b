-- Each reading with its zone's mean congestion in the latest 5-minute arrival interval that had ended when it landed.
WITH r AS (
    SELECT *, row_number() OVER () AS id, time_bucket(INTERVAL 5 MINUTE, landed_at) AS bucket,
           nfc_normalize(lower(regexp_replace(nfc_normalize(zone), '^\s+|\s+$', '', 'g'))) AS zone_key
    FROM camera_readings
),
s AS (
    SELECT zone_key, bucket + INTERVAL 5 MINUTE AS known_at, avg(congestion_index) AS zone_congestion,
           CASE WHEN sum(round(congestion_index * 100)) > 70 * count(congestion_index) THEN 'CRITICAL' ELSE 'NORMAL' END AS zone_flag
    FROM r WHERE congestion_index IS NOT NULL AND zone IS NOT NULL GROUP BY zone_key, bucket
)
SELECT r.camera_id, r."timestamp", r.zone, r.vehicle_count, r.avg_speed, r.congestion_index, r.status, r.landed_at,
       s.known_at, s.zone_congestion, s.zone_flag
FROM r ASOF LEFT JOIN s ON r.zone_key = s.zone_key AND r.landed_at >= s.known_at
