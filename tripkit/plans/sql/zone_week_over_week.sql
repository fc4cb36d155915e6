-- Weekly trips per drop-off zone and change from the previous week.
WITH w AS (
  SELECT dropoff_zip AS zip_code, CAST(date_trunc('week', tpep_pickup_datetime) AS DATE) AS week_start, count(*) AS trip_count
  FROM taxi_trips WHERE dropoff_zip IS NOT NULL GROUP BY 1, 2)
SELECT a.zip_code, a.week_start, a.trip_count, coalesce(b.trip_count, 0) AS prev_week_count,
       a.trip_count - coalesce(b.trip_count, 0) AS change
FROM w a LEFT JOIN w b ON a.zip_code = b.zip_code AND b.week_start = a.week_start - INTERVAL 7 DAY
