-- Per daily batch of arrivals, the groups of the daily zone report that it changed.
WITH timed AS (
    SELECT *, round(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60.0, 2) AS duration_min FROM taxi_trips
), added AS (
    SELECT received_at::DATE AS batch_date, tpep_pickup_datetime::DATE AS pickup_date, dropoff_zip AS zip_code,
           count(*) AS trips, sum(duration_min) AS minutes, sum(trip_distance) AS miles, count(trip_distance) AS measured
    FROM timed WHERE duration_min < 200
    GROUP BY ALL
)
SELECT batch_date, pickup_date, zip_code,
       (sum(trips) OVER so_far - trips)::BIGINT AS trips_before,
       (sum(trips) OVER so_far)::BIGINT AS trip_count,
       sum(minutes) OVER so_far / sum(trips) OVER so_far AS avg_trip_duration,
       sum(miles) OVER so_far / nullif(sum(measured) OVER so_far, 0) AS avg_trip_distance
FROM added
WINDOW so_far AS (PARTITION BY pickup_date, zip_code ORDER BY batch_date)
