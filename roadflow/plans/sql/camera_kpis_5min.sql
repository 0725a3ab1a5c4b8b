-- Per camera and 5-minute window: readings, means, vehicles and the critical flag.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN try_cast(timestamp AS TIMESTAMP) END AS event_time
    FROM camera_readings
),
t AS (SELECT * FROM r WHERE event_time IS NOT NULL)
SELECT camera_id,
       time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end,
       count(*)::BIGINT AS readings,
       avg(avg_speed) AS avg_speed,
       sum(vehicle_count)::BIGINT AS vehicle_count_total,
       avg(congestion_index) AS rolling_congestion_index,
       CASE WHEN sum(round(congestion_index * 100)::BIGINT) > 70 * count(congestion_index)
            THEN 'CRITICAL' ELSE 'NORMAL' END AS critical_flag
FROM t
GROUP BY camera_id, time_bucket(INTERVAL 5 MINUTE, event_time)
