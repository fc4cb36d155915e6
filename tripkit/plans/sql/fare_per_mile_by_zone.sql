-- Fare per mile per pickup zone.
SELECT pickup_zip, count(*) AS trips, sum(fare_amount) AS total_fare, sum(trip_distance) AS total_miles,
       sum(fare_amount) / sum(trip_distance) AS fare_per_mile
FROM taxi_trips WHERE pickup_zip IS NOT NULL AND fare_amount > 0 AND trip_distance > 0 GROUP BY 1
