-- Trips per feed and vendor with a missing or out-of-area pickup or drop-off point.
WITH f AS (SELECT 'yellow' AS feed, * FROM yellow_feed UNION ALL SELECT 'green' AS feed, * FROM green_feed)
SELECT feed, vendor, count(*) AS trips, count(*) FILTER (WHERE (pickup_longitude IS NULL OR pickup_latitude IS NULL OR isnan(pickup_longitude) OR isnan(pickup_latitude) OR NOT (pickup_longitude BETWEEN -74.3 AND -73.6 AND pickup_latitude BETWEEN 40.4 AND 41.0))) AS bad_pickup,
       count(*) FILTER (WHERE (dropoff_longitude IS NULL OR dropoff_latitude IS NULL OR isnan(dropoff_longitude) OR isnan(dropoff_latitude) OR NOT (dropoff_longitude BETWEEN -74.3 AND -73.6 AND dropoff_latitude BETWEEN 40.4 AND 41.0))) AS bad_dropoff, count(*) FILTER (WHERE (pickup_longitude IS NULL OR pickup_latitude IS NULL OR isnan(pickup_longitude) OR isnan(pickup_latitude) OR NOT (pickup_longitude BETWEEN -74.3 AND -73.6 AND pickup_latitude BETWEEN 40.4 AND 41.0)) OR (dropoff_longitude IS NULL OR dropoff_latitude IS NULL OR isnan(dropoff_longitude) OR isnan(dropoff_latitude) OR NOT (dropoff_longitude BETWEEN -74.3 AND -73.6 AND dropoff_latitude BETWEEN 40.4 AND 41.0))) AS bad_any
FROM f GROUP BY 1, 2
