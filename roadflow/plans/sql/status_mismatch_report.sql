-- Per zone, reported status against the status the index implies.
SELECT zone, status, computed_status, count(*)::BIGINT AS readings,
       coalesce(status = computed_status, false) AS agrees
FROM (SELECT zone, status, CASE WHEN congestion_index IS NULL THEN NULL
            WHEN round(congestion_index * 100) > 85 THEN 'CRITICAL'
            WHEN round(congestion_index * 100) > 60 THEN 'BUSY'
            ELSE 'NORMAL' END AS computed_status FROM camera_readings)
GROUP BY zone, status, computed_status
