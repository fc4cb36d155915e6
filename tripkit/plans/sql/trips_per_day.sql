-- Trips per pickup date.
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trip_count
FROM taxi_trips GROUP BY 1 ORDER BY 1
