-- Mean speed per pickup hour.
WITH timed AS (SELECT *, round(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60.0, 2) AS duration_min, strftime(tpep_pickup_datetime, '%a') AS day_of_week FROM taxi_trips)
SELECT strftime(tpep_pickup_datetime, '%H') AS pickup_hour, count(*) AS trips,
       avg(trip_distance / (duration_min / 60.0)) AS avg_mph
FROM timed WHERE trip_distance > 0 AND duration_min > 0 AND duration_min < 200 GROUP BY 1
