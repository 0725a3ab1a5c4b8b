-- Per zone, readings labelled exactly NORMAL, BUSY, CRITICAL, and all others.
SELECT zone,
       count(*) FILTER (WHERE status = 'NORMAL')::BIGINT AS normal,
       count(*) FILTER (WHERE status = 'BUSY')::BIGINT AS busy,
       count(*) FILTER (WHERE status = 'CRITICAL')::BIGINT AS critical,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('NORMAL', 'BUSY', 'CRITICAL'))::BIGINT AS other
FROM camera_readings GROUP BY zone
