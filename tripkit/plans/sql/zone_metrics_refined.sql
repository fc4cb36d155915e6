-- Drop-off zone report over weekend trips longer than a mile.
WITH timed AS (SELECT *, round(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60.0, 2) AS duration_min, strftime(tpep_pickup_datetime, '%a') AS day_of_week FROM taxi_trips)
SELECT dropoff_zip AS zip_code, avg(duration_min) AS avg_trip_duration,
       count(*) AS trip_count, avg(trip_distance) AS avg_trip_distance
FROM timed WHERE duration_min < 200 AND day_of_week IN ('Sat', 'Sun') AND trip_distance > 1
GROUP BY dropoff_zip
