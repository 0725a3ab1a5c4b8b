-- The camera listings read back from CSV: the listings themselves.
SELECT camera_id, zone, latitude, longitude, installation_year FROM cameras
