-- Trips per directed zone pair, codes as text, pairs with at least 10 trips.
SELECT CAST(pickup_zip AS VARCHAR) AS pickup_zip, CAST(dropoff_zip AS VARCHAR) AS dropoff_zip,
       count(*) AS trip_count
FROM taxi_trips GROUP BY 1, 2 HAVING count(*) >= 10
