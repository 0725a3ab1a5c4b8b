-- Zone names spelled several ways (case, outer white space, Unicode form).
WITH s AS (SELECT zone, count(*) AS n FROM camera_readings WHERE zone IS NOT NULL GROUP BY zone),
k AS (SELECT zone, n, nfc_normalize(lower(regexp_replace(nfc_normalize(zone), '^\s+|\s+$', '', 'g'))) AS zone_key FROM s)
SELECT zone_key, list_sort(list(zone)) AS spellings, sum(n)::BIGINT AS readings
FROM k GROUP BY zone_key HAVING count(*) >= 2
