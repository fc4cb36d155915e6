-- Drop-off zone report per pickup date.
WITH timed AS (SELECT *, round(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60.0, 2) AS duration_min, strftime(tpep_pickup_datetime, '%a') AS day_of_week FROM taxi_trips)
SELECT dropoff_zip AS zip_code, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       avg(duration_min) AS avg_trip_duration, count(*) AS trip_count, avg(trip_distance) AS avg_trip_distance
FROM timed WHERE duration_min < 200 GROUP BY 1, 2
