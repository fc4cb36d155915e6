-- Rides per pickup hour of day.
SELECT strftime(tpep_pickup_datetime, '%H') AS pickup_hour, count(*) AS trip_count
FROM taxi_trips GROUP BY 1 ORDER BY 1
