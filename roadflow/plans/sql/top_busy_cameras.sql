-- The twenty cameras that counted the most vehicles.
WITH c AS (SELECT camera_id, sum(vehicle_count)::BIGINT AS vehicles, count(*)::BIGINT AS readings
           FROM camera_readings WHERE camera_id IS NOT NULL GROUP BY camera_id)
SELECT row_number() OVER (ORDER BY vehicles DESC NULLS LAST, camera_id)::INTEGER AS rank, camera_id, vehicles, readings
FROM c ORDER BY vehicles DESC NULLS LAST, camera_id LIMIT 20
