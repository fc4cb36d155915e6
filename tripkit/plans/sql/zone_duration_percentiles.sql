-- Nearest-rank median and 90th percentile of duration per drop-off zone.
WITH timed AS (SELECT *, round(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60.0, 2) AS duration_min, strftime(tpep_pickup_datetime, '%a') AS day_of_week FROM taxi_trips),
k AS (SELECT dropoff_zip AS zip_code, duration_min AS v,
             row_number() OVER (PARTITION BY dropoff_zip ORDER BY duration_min) AS pos,
             count(*) OVER (PARTITION BY dropoff_zip) AS n
      FROM timed WHERE duration_min < 200 AND dropoff_zip IS NOT NULL)
SELECT zip_code, max(n) AS trip_count,
       max(v) FILTER (WHERE pos = ceil(0.5 * n)) AS p50_duration,
       max(v) FILTER (WHERE pos = ceil(0.9 * n)) AS p90_duration
FROM k GROUP BY 1
