-- Daily data-quality counts for the raw readings.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN try_cast(timestamp AS TIMESTAMP) END AS event_time
    FROM camera_readings
)
SELECT (landed_at AT TIME ZONE 'UTC')::DATE AS landed_date,
       count(*)::BIGINT AS rows,
       count(DISTINCT (camera_id, timestamp, zone, vehicle_count, avg_speed, congestion_index, status, landed_at))::BIGINT
           AS distinct_rows,
       count(*) FILTER (WHERE event_time IS NULL)::BIGINT AS no_event_time,
       count(*) FILTER (WHERE zone IS NULL)::BIGINT AS null_zone,
       count(*) FILTER (WHERE vehicle_count IS NULL OR avg_speed IS NULL OR congestion_index IS NULL)::BIGINT
           AS null_measure,
       count(*) FILTER (WHERE vehicle_count < 0 OR avg_speed < 0 OR avg_speed > 300
                        OR congestion_index < 0 OR congestion_index > 1)::BIGINT AS out_of_range,
       count(*) FILTER (WHERE camera_id IS NOT NULL
                        AND camera_id NOT IN (SELECT camera_id FROM cameras))::BIGINT AS unknown_camera
FROM r GROUP BY 1
