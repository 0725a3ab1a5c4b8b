-- Mean congestion per zone and hour of day, one column per hour.
WITH r AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN try_cast(timestamp AS TIMESTAMP) END AS event_time
    FROM camera_readings
),
t AS (SELECT * FROM r WHERE event_time IS NOT NULL)
SELECT zone,
       avg(congestion_index) FILTER (WHERE hour(event_time) = 0) AS h00,
       avg(congestion_index) FILTER (WHERE hour(event_time) = 1) AS h01,
       avg(congestion_index) FILTER (WHERE hour(event_time) = 2) AS h02,
       avg(congestion_index) FILTER (WHERE hour(event_time) = 3) AS h03,
       avg(congestion_index) FILTER (WHERE hour(event_time) = 4) AS h04,
       avg(congestion_index) FILTER (WHERE hour(event_time) = 5) AS h05,
       avg(congestion_index) FILTER (WHERE hour(event_time) = 6) AS h06,
       avg(congestion_index) FILTER (WHERE hour(event_time) = 7) AS h07,
       avg(congestion_index) FILTER (WHERE hour(event_time) = 8) AS h08,
       avg(congestion_index) FILTER (WHERE hour(event_time) = 9) AS h09,
       avg(congestion_index) FILTER (WHERE hour(event_time) = 10) AS h10,
       avg(congestion_index) FILTER (WHERE hour(event_time) = 11) AS h11,
       avg(congestion_index) FILTER (WHERE hour(event_time) = 12) AS h12,
       avg(congestion_index) FILTER (WHERE hour(event_time) = 13) AS h13,
       avg(congestion_index) FILTER (WHERE hour(event_time) = 14) AS h14,
       avg(congestion_index) FILTER (WHERE hour(event_time) = 15) AS h15,
       avg(congestion_index) FILTER (WHERE hour(event_time) = 16) AS h16,
       avg(congestion_index) FILTER (WHERE hour(event_time) = 17) AS h17,
       avg(congestion_index) FILTER (WHERE hour(event_time) = 18) AS h18,
       avg(congestion_index) FILTER (WHERE hour(event_time) = 19) AS h19,
       avg(congestion_index) FILTER (WHERE hour(event_time) = 20) AS h20,
       avg(congestion_index) FILTER (WHERE hour(event_time) = 21) AS h21,
       avg(congestion_index) FILTER (WHERE hour(event_time) = 22) AS h22,
       avg(congestion_index) FILTER (WHERE hour(event_time) = 23) AS h23
FROM t GROUP BY zone
