-- Cameras listed more than once, and whether their listings disagree.
WITH d AS (SELECT camera_id, zone, latitude, longitude, installation_year, count(*) AS copies
           FROM cameras GROUP BY ALL)
SELECT camera_id, sum(copies)::BIGINT AS listings, count(*)::BIGINT AS distinct_rows,
       list_sort(list_distinct(list(zone))) AS zones, count(*) > 1 AS conflicting
FROM d GROUP BY camera_id HAVING sum(copies) >= 2
