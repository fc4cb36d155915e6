-- Ten busiest drop-off zones.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, dropoff_zip) AS INTEGER) AS rank,
       dropoff_zip AS zip_code, count(*) AS trip_count
FROM taxi_trips WHERE dropoff_zip IS NOT NULL GROUP BY dropoff_zip
ORDER BY 1 LIMIT 10
