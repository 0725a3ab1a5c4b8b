-- Daily counts of delivered lines per record-shape issue.
WITH l AS (
    SELECT landed_date, obj AS line, obj IS NOT NULL AS is_object
    FROM (SELECT (landed_at AT TIME ZONE 'UTC')::DATE AS landed_date,
                 CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END AS obj
          FROM reading_lines)
),
issues AS (
    SELECT landed_date, 'not_object' AS issue FROM l WHERE NOT coalesce(is_object, false)
    UNION ALL
    SELECT landed_date, unnest(list_filter([
            CASE WHEN json_type(line, '$.camera_id') IS NULL THEN 'missing:camera_id'
                 WHEN json_type(line, '$.camera_id') = 'NULL' THEN 'null:camera_id'
                 WHEN NOT (json_type(line, '$.camera_id') = 'VARCHAR') THEN 'wrong_type:camera_id' END,
            CASE WHEN json_type(line, '$.timestamp') IS NULL THEN 'missing:timestamp'
                 WHEN json_type(line, '$.timestamp') = 'NULL' THEN 'null:timestamp'
                 WHEN NOT (json_type(line, '$.timestamp') = 'VARCHAR') THEN 'wrong_type:timestamp' END,
            CASE WHEN json_type(line, '$.zone') IS NULL THEN 'missing:zone'
                 WHEN json_type(line, '$.zone') = 'NULL' THEN 'null:zone'
                 WHEN NOT (json_type(line, '$.zone') = 'VARCHAR') THEN 'wrong_type:zone' END,
            CASE WHEN json_type(line, '$.vehicle_count') IS NULL THEN 'missing:vehicle_count'
                 WHEN json_type(line, '$.vehicle_count') = 'NULL' THEN 'null:vehicle_count'
                 WHEN NOT (json_type(line, '$.vehicle_count') IN ('BIGINT', 'UBIGINT')) THEN 'wrong_type:vehicle_count' END,
            CASE WHEN json_type(line, '$.avg_speed') IS NULL THEN 'missing:avg_speed'
                 WHEN json_type(line, '$.avg_speed') = 'NULL' THEN 'null:avg_speed'
                 WHEN NOT (json_type(line, '$.avg_speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'wrong_type:avg_speed' END,
            CASE WHEN json_type(line, '$.congestion_index') IS NULL THEN 'missing:congestion_index'
                 WHEN json_type(line, '$.congestion_index') = 'NULL' THEN 'null:congestion_index'
                 WHEN NOT (json_type(line, '$.congestion_index') IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'wrong_type:congestion_index' END,
            CASE WHEN json_type(line, '$.status') IS NULL THEN 'missing:status'
                 WHEN json_type(line, '$.status') = 'NULL' THEN 'null:status'
                 WHEN NOT (json_type(line, '$.status') = 'VARCHAR') THEN 'wrong_type:status' END], lambda x: x IS NOT NULL)) AS issue
    FROM l WHERE is_object
    UNION ALL
    SELECT landed_date, 'extra:' || k AS issue
    FROM (SELECT landed_date, unnest(json_keys(line)) AS k FROM l WHERE is_object)
    WHERE k NOT IN ('camera_id', 'timestamp', 'zone', 'vehicle_count', 'avg_speed', 'congestion_index', 'status')
)
SELECT landed_date, issue, count(*)::BIGINT AS lines FROM issues GROUP BY ALL
