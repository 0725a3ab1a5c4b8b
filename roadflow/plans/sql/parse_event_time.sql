-- Every reading with its event-time text turned into a timestamp (null when invalid).
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN try_cast(timestamp AS TIMESTAMP) END AS event_time
    FROM camera_readings
)
SELECT camera_id, event_time AS timestamp, zone, vehicle_count, avg_speed, congestion_index, status, landed_at FROM r
