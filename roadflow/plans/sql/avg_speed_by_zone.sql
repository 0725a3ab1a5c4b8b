-- Mean of the 5-minute windows' mean speeds per zone, slowest first.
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
)
SELECT zone, avg(avg_speed) AS avg_speed_zone FROM kpi GROUP BY zone ORDER BY avg_speed_zone ASC NULLS LAST
