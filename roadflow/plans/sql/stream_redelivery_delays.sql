-- How long after its first delivery each redelivered record came again.
WITH n AS (
    SELECT *, row_number() OVER w AS nth, first_value(landed_at) OVER w AS first_landed_at
    FROM reading_lines WINDOW w AS (PARTITION BY record_seq ORDER BY landed_at, source_file, line_no)
)
SELECT source_file, line_no, record_seq, landed_at, first_landed_at,
       floor((epoch_us(landed_at) - epoch_us(first_landed_at)) / 1000000)::BIGINT AS delay_seconds
FROM n WHERE nth > 1
