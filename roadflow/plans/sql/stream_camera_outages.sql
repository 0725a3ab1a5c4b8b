-- Silences of more than six hours between a camera's signs of life, and since its last one.
WITH signs AS (
    SELECT landed_at,
           CASE WHEN regexp_full_match(line, 'HEARTBEAT \S+') THEN line[11:]
                WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' AND json_type(line, '$.camera_id') = 'VARCHAR' THEN line ->> '$.camera_id' END
           END AS camera_id
    FROM reading_lines
),
s AS (
    SELECT camera_id, landed_at AS outage_start, lead(landed_at) OVER (PARTITION BY camera_id ORDER BY landed_at) AS outage_end
    FROM signs WHERE camera_id IS NOT NULL
)
SELECT camera_id, outage_start, outage_end FROM s
WHERE coalesce(outage_end, (SELECT max(landed_at) FROM reading_lines)) - outage_start > INTERVAL 6 HOUR
