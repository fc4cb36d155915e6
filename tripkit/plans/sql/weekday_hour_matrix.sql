-- Trips per pickup weekday and hour.
SELECT strftime(tpep_pickup_datetime, '%a') AS day_of_week, strftime(tpep_pickup_datetime, '%H') AS pickup_hour,
       count(*) AS trip_count
FROM taxi_trips GROUP BY 1, 2
