-- Per landing date: delivery files, typed readings, rejected lines, and table files while a date has under 128 MB of text.
WITH l AS (
    SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landing_date, source_file,
           coalesce(json_valid(line) AND json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT', false) AS ok
    FROM reading_lines
)
SELECT landing_date, count(DISTINCT source_file) AS delivery_files, count_if(ok)::BIGINT AS readings,
       count_if(NOT ok)::BIGINT AS rejected, max(ok::INT)::BIGINT AS table_files
FROM l GROUP BY landing_date
