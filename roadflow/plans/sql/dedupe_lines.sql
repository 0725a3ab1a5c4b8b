-- One row per distinct JSON-object line text: its earliest delivery.
SELECT record_seq, source_file, line_no, landed_at, line
FROM (SELECT *, row_number() OVER (PARTITION BY line ORDER BY landed_at, record_seq, source_file, line_no) AS rn
      FROM reading_lines WHERE coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false))
WHERE rn = 1
