WITH raw AS (
  SELECT * FROM yellow_feed UNION ALL SELECT * FROM green_feed
), clean AS (
  SELECT vendor FROM raw
  WHERE trip_distance > 0 AND NOT isnan(fare_amount) AND ceil(fare_amount) > 0
    AND NOT (trip_distance < 5 AND ceil(fare_amount) > 100)
), timed AS (
  SELECT *, epoch_us(date_trunc('second', tpep_dropoff_datetime)) - epoch_us(date_trunc('second', tpep_pickup_datetime)) AS us
  FROM taxi_trips
), reports AS (
  -- Minutes rounded half up to two decimals are below 200 when the seconds are below 199.995 * 60.
  SELECT 'zones' AS object, count(*) AS n FROM timed WHERE us < 199.995 * 60000000 GROUP BY dropoff_zip
  UNION ALL SELECT 'zone_pairs', count(*) FROM timed GROUP BY pickup_zip, dropoff_zip HAVING count(*) >= 10
  UNION ALL SELECT 'days', count(*) FROM timed GROUP BY CAST(tpep_pickup_datetime AT TIME ZONE 'UTC' AS DATE)
  UNION ALL SELECT 'hours', count(*) FROM timed GROUP BY hour(tpep_pickup_datetime AT TIME ZONE 'UTC')
  UNION ALL SELECT 'locality', count(*) FROM timed GROUP BY pickup_zip = dropoff_zip
)
SELECT 'raw' AS object, count(*) AS row_count, count(*) AS trips FROM raw
UNION ALL SELECT 'clean', count(*), count(*) FROM clean
UNION ALL SELECT 'yellow', count(*), count(*) FROM clean WHERE vendor = '1'
UNION ALL SELECT 'green', count(*), count(*) FROM clean WHERE vendor = '2'
UNION ALL SELECT object, count(*), CAST(sum(n) AS BIGINT) FROM reports GROUP BY object
