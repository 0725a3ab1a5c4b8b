-- Hourly congestion of every placed camera over four weeks; hours without a value take the mean of the five nearest cameras.
WITH p AS (
    SELECT camera_id, min(latitude) AS lat, min(longitude) AS lon
    FROM cameras
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0.0 AND longitude = 0.0) AND camera_id IS NOT NULL
    GROUP BY camera_id
    HAVING count(DISTINCT (latitude, longitude)) = 1
),
d AS (
    SELECT a.camera_id, b.camera_id AS neighbour_id,
           round(2 * 6371000 * asin(sqrt(least(1.0, sin(radians(b.lat - a.lat) / 2) ** 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))), 2) AS distance_m
    FROM p a JOIN p b ON a.camera_id <> b.camera_id
),
near AS (SELECT camera_id, neighbour_id FROM d QUALIFY row_number() OVER (PARTITION BY camera_id ORDER BY distance_m, neighbour_id) <= 5),
r AS (
    SELECT camera_id, congestion_index,
           CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN try_cast(timestamp AS TIMESTAMP) END AS event_time
    FROM camera_readings WHERE congestion_index IS NOT NULL
),
own AS (SELECT camera_id, time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start, avg(congestion_index) AS value FROM r GROUP BY ALL),
lent AS (
    SELECT near.camera_id, own.hour_start, avg(own.value) AS value
    FROM near JOIN own ON own.camera_id = near.neighbour_id GROUP BY ALL
),
hours AS (SELECT unnest(generate_series(TIMESTAMP '2026-03-02', TIMESTAMP '2026-03-29 23:00', INTERVAL 1 HOUR)) AS hour_start)
SELECT p.camera_id, hours.hour_start, coalesce(own.value, lent.value) AS congestion,
       CASE WHEN own.value IS NOT NULL THEN 'own' WHEN lent.value IS NOT NULL THEN 'neighbours' END AS source
FROM p CROSS JOIN hours
LEFT JOIN own ON own.camera_id = p.camera_id AND own.hour_start = hours.hour_start
LEFT JOIN lent ON lent.camera_id = p.camera_id AND lent.hour_start = hours.hour_start
