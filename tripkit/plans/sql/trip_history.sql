WITH versions AS (
  SELECT * FROM taxi_trips
  QUALIFY row_number() OVER (
    PARTITION BY trip_id, received_at
    ORDER BY tpep_pickup_datetime DESC NULLS LAST, tpep_dropoff_datetime DESC NULLS LAST,
      trip_distance DESC NULLS LAST, fare_amount DESC NULLS LAST, pickup_zip DESC NULLS LAST, dropoff_zip DESC NULLS LAST
  ) = 1
)
SELECT trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount, pickup_zip, dropoff_zip,
  received_at AS valid_from,
  lead(received_at) OVER (PARTITION BY trip_id ORDER BY received_at) AS valid_to
FROM versions
