-- Every reading with the status its congestion index implies.
SELECT camera_id, timestamp, zone, congestion_index, status, CASE WHEN congestion_index IS NULL THEN NULL
            WHEN round(congestion_index * 100) > 85 THEN 'CRITICAL'
            WHEN round(congestion_index * 100) > 60 THEN 'BUSY'
            ELSE 'NORMAL' END AS computed_status FROM camera_readings
