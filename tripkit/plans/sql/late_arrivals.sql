-- Per pickup date, trips that arrived over an hour after drop-off.
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       count(tpep_dropoff_datetime) AS with_dropoff,
       count(*) FILTER (WHERE received_at > tpep_dropoff_datetime + INTERVAL 1 HOUR) AS late,
       CASE WHEN count(tpep_dropoff_datetime) > 0
            THEN count(*) FILTER (WHERE received_at > tpep_dropoff_datetime + INTERVAL 1 HOUR) / count(tpep_dropoff_datetime) END AS late_share
FROM taxi_trips GROUP BY 1
