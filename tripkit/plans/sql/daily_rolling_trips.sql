-- Trips per pickup date and the trailing seven-day total.
WITH d AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trip_count FROM taxi_trips GROUP BY 1)
SELECT a.pickup_date, a.trip_count, sum(b.trip_count) AS trailing_7d
FROM d a JOIN d b ON b.pickup_date BETWEEN a.pickup_date - INTERVAL 6 DAY AND a.pickup_date
GROUP BY 1, 2
