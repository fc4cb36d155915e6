-- Trips per one-mile distance bin with an open top bin.
SELECT CAST(CASE WHEN trip_distance >= 50 THEN 50 ELSE floor(trip_distance) END AS BIGINT) AS bin_start,
       count(*) AS trip_count
FROM taxi_trips WHERE trip_distance >= 0 GROUP BY 1
