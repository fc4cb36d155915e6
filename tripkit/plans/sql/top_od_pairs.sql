-- Twenty busiest directed zone pairs.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, pickup_zip, dropoff_zip) AS INTEGER) AS rank,
       pickup_zip, dropoff_zip, count(*) AS trip_count
FROM taxi_trips WHERE pickup_zip IS NOT NULL AND dropoff_zip IS NOT NULL GROUP BY 2, 3
ORDER BY 1 LIMIT 20
