-- Duration in minutes and pickup weekday of every trip.
WITH timed AS (SELECT *, round(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60.0, 2) AS duration_min, strftime(tpep_pickup_datetime, '%a') AS day_of_week FROM taxi_trips)
SELECT trip_id, duration_min, day_of_week FROM timed
