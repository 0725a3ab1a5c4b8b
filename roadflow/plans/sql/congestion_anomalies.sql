-- Hours whose zone congestion lies 3+ sample deviations from that zone's usual level at that hour.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN try_cast(timestamp AS TIMESTAMP) END AS event_time
    FROM camera_readings
),
t AS (SELECT * FROM r WHERE event_time IS NOT NULL),
hourly AS (
    SELECT zone,
           avg(congestion_index) AS hourly_congestion,
           time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
           time_bucket(INTERVAL 1 HOUR, event_time) + INTERVAL 1 HOUR AS window_end
    FROM t
    GROUP BY zone, time_bucket(INTERVAL 1 HOUR, event_time)
),
h AS (SELECT *, hour(window_start) AS hod FROM hourly WHERE hourly_congestion IS NOT NULL),
b AS (
    SELECT zone, hod, avg(hourly_congestion) AS baseline_mean, stddev_samp(hourly_congestion) AS baseline_std,
           count(*) AS n
    FROM h GROUP BY zone, hod
)
SELECT h.zone, h.window_start, h.hourly_congestion, b.baseline_mean, b.baseline_std,
       (h.hourly_congestion - b.baseline_mean) / b.baseline_std AS z
FROM h JOIN b ON h.zone IS NOT DISTINCT FROM b.zone AND h.hod = b.hod
WHERE b.n >= 5 AND b.baseline_std > 0
  AND abs((h.hourly_congestion - b.baseline_mean) / b.baseline_std) >= 3
