-- For each two zones, the order and lag at which their deviations from the usual congestion agree best.
WITH r AS (
    SELECT nfc_normalize(lower(regexp_replace(nfc_normalize(zone), '^\s+|\s+$', '', 'g'))) AS zone, congestion_index,
           CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN try_cast(timestamp AS TIMESTAMP) END AS event_time
    FROM camera_readings WHERE zone IS NOT NULL AND congestion_index IS NOT NULL
),
w AS (
    SELECT zone, time_bucket(INTERVAL 5 MINUTE, event_time) AS seen_at, avg(congestion_index) AS value
    FROM r WHERE event_time IS NOT NULL GROUP BY ALL
),
d AS (SELECT zone, seen_at, round(value - avg(value) OVER (PARTITION BY zone, dayofweek(seen_at), hour(seen_at)), 9) AS deviation FROM w),
c AS (
    SELECT a.zone AS leader, b.zone AS follower, l.lag_minutes::INT AS lag_minutes,
           round(corr(a.deviation, b.deviation), 9) AS correlation, count(*) AS pairs
    FROM range(0, 65, 5) l(lag_minutes) CROSS JOIN d a
    JOIN d b ON b.seen_at = a.seen_at + to_minutes(l.lag_minutes) AND a.zone <> b.zone
    GROUP BY ALL
    HAVING count(*) >= 100 AND min(a.deviation) < max(a.deviation) AND min(b.deviation) < max(b.deviation)
)
SELECT leader, follower, lag_minutes, correlation, pairs FROM c
QUALIFY row_number() OVER (PARTITION BY least(leader, follower), greatest(leader, follower)
                           ORDER BY correlation DESC, lag_minutes, leader) = 1
