-- The newest version of every trip; ties broken column by column, NULL lowest.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC, tpep_pickup_datetime DESC NULLS LAST,
         tpep_dropoff_datetime DESC NULLS LAST, trip_distance DESC NULLS LAST, fare_amount DESC NULLS LAST,
         pickup_zip DESC NULLS LAST, dropoff_zip DESC NULLS LAST) AS rn
  FROM taxi_trips) WHERE rn = 1
