-- Per zone, ISO weekday and hour: readings, mean congestion, vehicles.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN try_cast(timestamp AS TIMESTAMP) END AS event_time
    FROM camera_readings
),
t AS (SELECT * FROM r WHERE event_time IS NOT NULL)
SELECT zone, isodow(event_time)::INTEGER AS weekday, hour(event_time)::INTEGER AS hour,
       count(*)::BIGINT AS readings, avg(congestion_index) AS avg_congestion, sum(vehicle_count)::BIGINT AS vehicles
FROM t GROUP BY zone, isodow(event_time), hour(event_time)
