-- Busy directed zone pairs under the duration cap.
WITH timed AS (SELECT *, round(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60.0, 2) AS duration_min, strftime(tpep_pickup_datetime, '%a') AS day_of_week FROM taxi_trips)
SELECT pickup_zip, dropoff_zip, count(*) AS trip_count, avg(duration_min) AS avg_trip_duration,
       avg(trip_distance) AS avg_trip_distance
FROM timed WHERE duration_min < 200 AND pickup_zip IS NOT NULL AND dropoff_zip IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 10
