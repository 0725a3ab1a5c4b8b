-- Cameras per listed zone, installation years and cameras lacking a position.
SELECT zone, count(DISTINCT camera_id)::BIGINT AS cameras,
       min(installation_year) FILTER (WHERE installation_year <> 0)::INTEGER AS first_year,
       max(installation_year) FILTER (WHERE installation_year <> 0)::INTEGER AS last_year,
       count(DISTINCT camera_id) FILTER (WHERE latitude IS NULL OR longitude IS NULL
                                         OR (latitude = 0.0 AND longitude = 0.0))::BIGINT AS no_position
FROM cameras GROUP BY zone
