-- First delivery of each record sequence number.
SELECT record_seq, source_file, line_no, landed_at, line
FROM (SELECT *, row_number() OVER (PARTITION BY record_seq ORDER BY landed_at, source_file, line_no) AS rn
      FROM reading_lines)
WHERE rn = 1
