-- Five busiest drop-off zones per pickup date, ties sharing a rank.
WITH c AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, dropoff_zip AS zip_code, count(*) AS trip_count
  FROM taxi_trips WHERE dropoff_zip IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY pickup_date ORDER BY trip_count DESC) AS INTEGER) AS day_rank FROM c)
SELECT * FROM r WHERE day_rank <= 5
