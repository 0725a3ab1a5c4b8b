-- The landed raw zone: every delivered line exactly once.
SELECT source_file, line_no, record_seq, landed_at, line FROM reading_lines
