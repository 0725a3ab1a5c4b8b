-- 5-minute KPIs grouped by each camera's one listed zone (null when none or several).
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN try_cast(timestamp AS TIMESTAMP) END AS event_time
    FROM camera_readings
),
t AS (SELECT * FROM r WHERE event_time IS NOT NULL),
mz AS (
    SELECT camera_id, min(zone) AS metadata_zone
    FROM cameras
    WHERE zone IS NOT NULL
    GROUP BY camera_id
    HAVING count(DISTINCT zone) = 1
),
j AS (
    SELECT t.*, mz.metadata_zone FROM t LEFT JOIN mz ON t.camera_id = mz.camera_id
)
SELECT metadata_zone AS zone,
       avg(avg_speed) AS avg_speed,
       sum(vehicle_count)::BIGINT AS vehicle_count_total,
       avg(congestion_index) AS rolling_congestion_index,
       CASE WHEN sum(round(congestion_index * 100)::BIGINT) > 70 * count(congestion_index)
            THEN 'CRITICAL' ELSE 'NORMAL' END AS critical_flag,
       time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end
FROM j
GROUP BY metadata_zone, time_bucket(INTERVAL 5 MINUTE, event_time)
