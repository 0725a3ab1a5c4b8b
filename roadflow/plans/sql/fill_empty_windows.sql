-- Dense 5-minute series per zone over 2026-03-02 to 2026-03-30, empty windows filled.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN try_cast(timestamp AS TIMESTAMP) END AS event_time
    FROM camera_readings
),
t AS (SELECT * FROM r WHERE event_time IS NOT NULL),
kpi AS (
    SELECT zone,
           avg(avg_speed) AS avg_speed,
           sum(vehicle_count)::BIGINT AS vehicle_count_total,
           avg(congestion_index) AS rolling_congestion_index,
           CASE WHEN sum(round(congestion_index * 100)::BIGINT) > 70 * count(congestion_index)
                THEN 'CRITICAL' ELSE 'NORMAL' END AS critical_flag,
           time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
           time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end
    FROM t
    GROUP BY zone, time_bucket(INTERVAL 5 MINUTE, event_time)
),
span AS (
    SELECT * FROM kpi
    WHERE window_start >= TIMESTAMP '2026-03-02 00:00:00' AND window_start < TIMESTAMP '2026-03-30 00:00:00'
      AND zone IS NOT NULL
),
grid AS (
    SELECT z.zone, g.window_start
    FROM (SELECT DISTINCT zone FROM span) z,
         generate_series(TIMESTAMP '2026-03-02 00:00:00', TIMESTAMP '2026-03-29 23:55:00', INTERVAL 5 MINUTE) AS g(window_start)
)
SELECT g.zone, g.window_start, s.zone IS NOT NULL AS has_data,
       CASE WHEN s.zone IS NULL THEN 0 ELSE s.vehicle_count_total END::BIGINT AS vehicle_count_total,
       s.avg_speed, s.rolling_congestion_index
FROM grid g LEFT JOIN span s ON g.zone = s.zone AND g.window_start = s.window_start
