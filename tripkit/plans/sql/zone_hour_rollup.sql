-- Trips per pickup zone and hour, per zone, and overall.
WITH t AS (SELECT pickup_zip, strftime(tpep_pickup_datetime, '%H') AS pickup_hour FROM taxi_trips)
SELECT 'zone_hour' AS level, pickup_zip AS zip_code, pickup_hour, count(*) AS trip_count FROM t GROUP BY 2, 3
UNION ALL
SELECT 'zone', pickup_zip, NULL, count(*) FROM t GROUP BY 2
UNION ALL
SELECT 'all', NULL, NULL, count(*) FROM t
