-- Mean speed per zone over every reading, slowest first.
SELECT zone, avg(avg_speed) AS avg_speed_zone FROM camera_readings GROUP BY zone ORDER BY avg_speed_zone ASC NULLS LAST
