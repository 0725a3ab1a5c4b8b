-- 15-minute windows starting every 5 minutes: each reading falls in three of them.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN try_cast(timestamp AS TIMESTAMP) END AS event_time
    FROM camera_readings
),
t AS (SELECT * FROM r WHERE event_time IS NOT NULL),
s AS (
    SELECT t.*, time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(back) AS window_start
    FROM t, unnest([0, 5, 10]) AS u(back)
)
SELECT zone, window_start, window_start + INTERVAL 15 MINUTE AS window_end,
       count(*)::BIGINT AS readings, avg(avg_speed) AS avg_speed,
       sum(vehicle_count)::BIGINT AS vehicle_count_total, avg(congestion_index) AS avg_congestion
FROM s
GROUP BY zone, window_start
