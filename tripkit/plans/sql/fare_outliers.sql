WITH paid AS (
  SELECT trip_id, received_at, pickup_zip, dropoff_zip, fare_amount
  FROM taxi_trips
  WHERE pickup_zip IS NOT NULL AND dropoff_zip IS NOT NULL AND fare_amount > 0 AND NOT isnan(fare_amount)
), usual AS (
  SELECT pickup_zip, dropoff_zip, median(fare_amount) AS usual_fare
  FROM paid GROUP BY ALL HAVING count(*) >= 10
)
SELECT trip_id, received_at, pickup_zip, dropoff_zip, fare_amount, usual_fare
FROM paid JOIN usual USING (pickup_zip, dropoff_zip)
WHERE fare_amount > 3 * usual_fare
