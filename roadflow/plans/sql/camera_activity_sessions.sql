-- Per camera, event-time sessions split by 10-minute silences.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN try_cast(timestamp AS TIMESTAMP) END AS event_time
    FROM camera_readings
),
t AS (SELECT * FROM r WHERE event_time IS NOT NULL),
o AS (
    SELECT camera_id, event_time, vehicle_count,
           CASE WHEN lag(event_time) OVER (PARTITION BY camera_id ORDER BY event_time) IS NULL
                  OR event_time - lag(event_time) OVER (PARTITION BY camera_id ORDER BY event_time) >= INTERVAL 10 MINUTE
                THEN 1 ELSE 0 END AS new_session
    FROM t WHERE camera_id IS NOT NULL
),
s AS (
    SELECT *, sum(new_session) OVER (PARTITION BY camera_id ORDER BY event_time
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM o
)
SELECT camera_id, min(event_time) AS session_start, max(event_time) + INTERVAL 10 MINUTE AS session_end,
       count(*)::BIGINT AS readings, sum(vehicle_count)::BIGINT AS vehicles
FROM s GROUP BY camera_id, sid
