-- When each zone's congestion shifted for good: the heaviest split of its hourly deviations from the usual level.
WITH r AS (
    SELECT nfc_normalize(lower(regexp_replace(nfc_normalize(zone), '^\s+|\s+$', '', 'g'))) AS zone, congestion_index,
           CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN try_cast(timestamp AS TIMESTAMP) END AS event_time
    FROM camera_readings WHERE zone IS NOT NULL AND congestion_index IS NOT NULL
),
h AS (
    SELECT zone, time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start, avg(congestion_index) AS value
    FROM r WHERE event_time >= '2026-03-02' AND event_time < '2026-03-30' GROUP BY ALL
),
d AS (
    SELECT zone, hour_start, round(value - avg(value) OVER (PARTITION BY zone, dayofweek(hour_start), hour(hour_start)), 9) AS deviation
    FROM h
),
s AS (
    SELECT a.zone, b.hour_start AS shifted_at,
           (SELECT sum(deviation::DECIMAL(18, 9)) FROM d WHERE zone = a.zone AND hour_start < b.hour_start) AS weight,
           (SELECT avg(deviation) FROM d WHERE zone = a.zone AND hour_start < b.hour_start) AS level_before,
           (SELECT avg(deviation) FROM d WHERE zone = a.zone AND hour_start >= b.hour_start) AS level_after,
           a.spread, a.n
    FROM (SELECT zone, stddev_pop(deviation) AS spread, count(*) AS n, min(hour_start) AS first FROM d GROUP BY zone) a
    JOIN d b ON a.zone = b.zone AND b.hour_start > a.first
)
SELECT zone, shifted_at, level_before, level_after, abs(weight)::DOUBLE / spread / sqrt(n) AS strength
FROM s WHERE weight <> 0
QUALIFY row_number() OVER (PARTITION BY zone ORDER BY abs(weight) DESC, shifted_at) = 1
