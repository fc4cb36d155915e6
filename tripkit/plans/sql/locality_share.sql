-- Local and non-local trips and their shares.
WITH c AS (
  SELECT CASE WHEN pickup_zip = dropoff_zip THEN 'local' ELSE 'non-local' END AS locality, count(*) AS trip_count
  FROM taxi_trips GROUP BY 1)
SELECT locality, trip_count, trip_count / sum(trip_count) OVER () AS share FROM c
