-- Pickup sessions per zone split by gaps of 30 minutes or more (over distinct pickup
-- times, so copies of one time always share a session).
WITH d AS (SELECT pickup_zip, tpep_pickup_datetime AS ts, count(*) AS c FROM taxi_trips
           WHERE pickup_zip IS NOT NULL GROUP BY 1, 2),
t AS (SELECT *, lag(ts) OVER (PARTITION BY pickup_zip ORDER BY ts) AS prev FROM d),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY pickup_zip ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM t)
SELECT pickup_zip, min(ts) AS session_start, max(ts) AS session_end, CAST(sum(c) AS BIGINT) AS trip_count
FROM s GROUP BY pickup_zip, sid
