-- Readings and vehicles per zone, date and hour with day, zone and grand subtotals.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN try_cast(timestamp AS TIMESTAMP) END AS event_time
    FROM camera_readings
),
t AS (SELECT * FROM r WHERE event_time IS NOT NULL),
g AS (
    SELECT zone, event_time::DATE AS event_date, hour(event_time)::INTEGER AS hour,
           GROUPING(zone, event_time::DATE, hour(event_time)::INTEGER) AS gid,
           count(*)::BIGINT AS readings, sum(vehicle_count)::BIGINT AS vehicles
    FROM t GROUP BY ROLLUP (zone, event_time::DATE, hour(event_time)::INTEGER)
)
SELECT CASE gid WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END::INTEGER AS level,
       zone, event_date, hour, readings, vehicles
FROM g
