-- Trips by same-zone flag.
SELECT pickup_zip = dropoff_zip AS is_local, count(*) AS trip_count FROM taxi_trips GROUP BY 1
