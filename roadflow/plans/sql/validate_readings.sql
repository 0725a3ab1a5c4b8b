-- Every reading with the sorted codes of the rules it fails.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN try_cast(timestamp AS TIMESTAMP) END AS event_time
    FROM camera_readings
)
SELECT camera_id, timestamp, zone, vehicle_count, avg_speed, congestion_index, status, landed_at,
       list_filter([
        CASE WHEN coalesce(vehicle_count IS NULL OR vehicle_count < 0, false) THEN 'bad_count' END,
        CASE WHEN coalesce(congestion_index IS NULL OR congestion_index < 0 OR congestion_index > 1, false) THEN 'bad_index' END,
        CASE WHEN coalesce(avg_speed IS NULL OR avg_speed < 0 OR avg_speed > 300, false) THEN 'bad_speed' END,
        CASE WHEN coalesce(status IS NULL OR status NOT IN ('NORMAL', 'BUSY', 'CRITICAL'), false) THEN 'bad_status' END,
        CASE WHEN coalesce(event_time IS NULL, false) THEN 'bad_time' END,
        CASE WHEN coalesce(camera_id IS NULL, false) THEN 'missing_camera' END,
        CASE WHEN coalesce(zone IS NULL, false) THEN 'missing_zone' END,
        CASE WHEN coalesce(status IN ('NORMAL', 'BUSY', 'CRITICAL') AND congestion_index IS NOT NULL AND status <> (CASE WHEN congestion_index IS NULL THEN NULL
            WHEN round(congestion_index * 100) > 85 THEN 'CRITICAL'
            WHEN round(congestion_index * 100) > 60 THEN 'BUSY'
            ELSE 'NORMAL' END), false) THEN 'status_mismatch' END,
        CASE WHEN coalesce(camera_id IS NOT NULL AND camera_id NOT IN (SELECT camera_id FROM cameras), false) THEN 'unknown_camera' END], lambda x: x IS NOT NULL) AS problems
FROM r
