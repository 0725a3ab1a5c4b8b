-- Per event date and zone: readings, vehicles, means and critical windows.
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
daily AS (
    SELECT d.event_date, d.zone, d.readings, d.vehicles, d.avg_speed, d.avg_congestion,
           coalesce(c.critical_windows, 0)::BIGINT AS critical_windows
    FROM (SELECT event_time::DATE AS event_date, zone, count(*)::BIGINT AS readings,
                 sum(vehicle_count)::BIGINT AS vehicles, avg(avg_speed) AS avg_speed,
                 avg(congestion_index) AS avg_congestion
          FROM t GROUP BY event_time::DATE, zone) d
    LEFT JOIN (SELECT window_start::DATE AS event_date, zone, count(*) AS critical_windows
               FROM kpi WHERE critical_flag = 'CRITICAL' GROUP BY window_start::DATE, zone) c
      ON d.event_date = c.event_date AND d.zone IS NOT DISTINCT FROM c.zone
)
SELECT event_date, zone, readings, vehicles, avg_speed, avg_congestion, critical_windows FROM daily
