-- Readings per zone and lateness band.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN try_cast(timestamp AS TIMESTAMP) END AS event_time
    FROM camera_readings
)
SELECT zone,
       CASE WHEN event_time IS NULL THEN 'no_time'
            WHEN landed_at < event_time THEN 'ahead'
            WHEN landed_at - event_time < INTERVAL 5 MINUTE THEN '0-5m'
            WHEN landed_at - event_time < INTERVAL 60 MINUTE THEN '5-60m'
            WHEN landed_at - event_time < INTERVAL 4 HOUR THEN '1-4h'
            ELSE '4h+' END AS band,
       count(*)::BIGINT AS readings
FROM r GROUP BY ALL
