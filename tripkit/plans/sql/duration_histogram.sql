-- Trips per five-minute duration bin.
WITH timed AS (SELECT *, round(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60.0, 2) AS duration_min, strftime(tpep_pickup_datetime, '%a') AS day_of_week FROM taxi_trips)
SELECT CAST(5 * floor(duration_min / 5) AS BIGINT) AS bin_start, count(*) AS trip_count
FROM timed WHERE duration_min IS NOT NULL GROUP BY 1
