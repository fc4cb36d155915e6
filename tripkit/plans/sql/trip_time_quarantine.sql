-- Trips failing a time rule, with the first rule each fails.
WITH r AS (
  SELECT trip_id, received_at,
    CASE WHEN tpep_pickup_datetime < TIMESTAMPTZ '2024-03-01 00:00:00+00' OR tpep_pickup_datetime >= TIMESTAMPTZ '2024-04-01 00:00:00+00' THEN 'pickup_outside_month'
         WHEN tpep_dropoff_datetime IS NULL THEN 'no_dropoff'
         WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'dropoff_before_pickup'
         WHEN tpep_dropoff_datetime > tpep_pickup_datetime + INTERVAL 24 HOUR THEN 'over_24_hours' END AS reason
  FROM taxi_trips)
SELECT * FROM r WHERE reason IS NOT NULL
