-- Nearest-rank percentiles of arrival delay per pickup date.
WITH l AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
                  (epoch_us(received_at) - epoch_us(tpep_dropoff_datetime)) / 1000000.0 AS v
           FROM taxi_trips WHERE tpep_dropoff_datetime IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY pickup_date ORDER BY v) AS pos,
                count(*) OVER (PARTITION BY pickup_date) AS n FROM l)
SELECT pickup_date, max(n) AS trips,
       max(v) FILTER (WHERE pos = ceil(0.5 * n)) AS p50_lag_s,
       max(v) FILTER (WHERE pos = ceil(0.95 * n)) AS p95_lag_s,
       max(v) AS max_lag_s
FROM k GROUP BY 1
