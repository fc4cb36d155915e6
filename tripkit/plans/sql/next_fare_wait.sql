-- Per drop-off zone and hour, how long the next pickup in the zone takes to follow.
WITH pickups AS (
    SELECT DISTINCT pickup_zip AS zip_code, tpep_pickup_datetime AS start FROM taxi_trips WHERE pickup_zip IS NOT NULL
), ended AS (
    SELECT dropoff_zip AS zip_code, tpep_dropoff_datetime AS free FROM taxi_trips
    WHERE dropoff_zip IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime
), waits AS (
    SELECT e.zip_code, strftime(e.free, '%H') AS dropoff_hour, (epoch_us(p.start) - epoch_us(e.free)) / 60000000.0 AS wait
    FROM ended e ASOF LEFT JOIN pickups p ON e.zip_code = p.zip_code AND e.free <= p.start
)
SELECT zip_code, dropoff_hour, count(*) AS dropoffs, count(wait) AS with_next, median(wait) AS median_wait
FROM waits GROUP BY zip_code, dropoff_hour
