-- One copy of each identical raw reading row.
SELECT DISTINCT * FROM camera_readings
