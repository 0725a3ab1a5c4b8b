-- Currently critical 5-minute zone windows over the parsed delivered lines.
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
),
r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN try_cast(timestamp AS TIMESTAMP) END AS event_time
    FROM parsed
),
t AS (SELECT * FROM r WHERE event_time IS NOT NULL),
kpi AS (
    SELECT zone,
           avg(avg_speed) AS avg_speed,
           sum(vehicle_count)::BIGINT AS vehicle_count_total,
           avg(congestion_index) AS rolling_congestion_index,
           CASE WHEN sum(round(congestion_index * 100)::BIGINT) > 70 * count(congestion_index)
                THEN 'CRITICAL' ELSE 'NORMAL' END AS critical_flag,
           time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
           time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end
    FROM t
    GROUP BY zone, time_bucket(INTERVAL 5 MINUTE, event_time)
)
SELECT zone, avg_speed, vehicle_count_total, rolling_congestion_index, critical_flag, window_start, window_end FROM kpi WHERE critical_flag = 'CRITICAL'
