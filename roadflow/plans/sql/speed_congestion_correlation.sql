-- Per zone, Pearson correlation of speed and congestion index.
SELECT zone, count(*)::BIGINT AS pairs,
       CASE WHEN count(*) >= 2 AND min(avg_speed) < max(avg_speed) AND min(congestion_index) < max(congestion_index)
            THEN corr(avg_speed, congestion_index) END AS correlation
FROM camera_readings
WHERE avg_speed IS NOT NULL AND congestion_index IS NOT NULL
GROUP BY zone
