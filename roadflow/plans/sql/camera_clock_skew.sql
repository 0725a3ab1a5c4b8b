-- Per camera, how often and how far event times run ahead of arrival or lag an hour behind.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN try_cast(timestamp AS TIMESTAMP) END AS event_time
    FROM camera_readings
),
t AS (SELECT * FROM r WHERE event_time IS NOT NULL)
SELECT camera_id, count(*)::BIGINT AS readings,
       count(*) FILTER (WHERE event_time > landed_at)::BIGINT AS ahead,
       (max(epoch_us(event_time) - epoch_us(landed_at)) FILTER (WHERE event_time > landed_at) // 1000000)::BIGINT
           AS max_ahead_seconds,
       count(*) FILTER (WHERE event_time < landed_at - INTERVAL 1 HOUR)::BIGINT AS behind_over_1h
FROM t WHERE camera_id IS NOT NULL GROUP BY camera_id
