-- Typed readings parsed from the delivered lines that are JSON objects.
WITH parsed AS (
    SELECT record_seq, source_file, line_no, landed_at,
           CASE WHEN json_type(obj, '$.camera_id') = 'VARCHAR' THEN obj ->> '$.camera_id' END AS camera_id,
           CASE WHEN json_type(obj, '$.timestamp') = 'VARCHAR' THEN obj ->> '$.timestamp' END AS timestamp,
           CASE WHEN json_type(obj, '$.zone') = 'VARCHAR' THEN obj ->> '$.zone' END AS zone,
           CASE WHEN json_type(obj, '$.vehicle_count') IN ('BIGINT', 'UBIGINT')
                THEN (obj ->> '$.vehicle_count')::BIGINT END AS vehicle_count,
           CASE WHEN json_type(obj, '$.avg_speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (obj ->> '$.avg_speed')::DOUBLE END AS avg_speed,
           CASE WHEN json_type(obj, '$.congestion_index') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (obj ->> '$.congestion_index')::DOUBLE END AS congestion_index,
           CASE WHEN json_type(obj, '$.status') = 'VARCHAR' THEN obj ->> '$.status' END AS status
    FROM (SELECT *, CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END AS obj
          FROM reading_lines)
    WHERE obj IS NOT NULL
)
SELECT * FROM parsed
