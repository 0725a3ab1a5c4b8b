-- Per zone and event date, the hour with the most vehicles (earliest on ties).
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN try_cast(timestamp AS TIMESTAMP) END AS event_time
    FROM camera_readings
),
t AS (SELECT * FROM r WHERE event_time IS NOT NULL),
h AS (
    SELECT zone, event_time::DATE AS event_date, hour(event_time) AS hour,
           coalesce(sum(vehicle_count), 0)::BIGINT AS vehicles
    FROM t GROUP BY zone, event_time::DATE, hour(event_time)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY zone, event_date ORDER BY vehicles DESC, hour ASC) AS rn FROM h
)
SELECT zone, event_date, hour::INTEGER AS peak_hour, vehicles FROM ranked WHERE rn = 1
