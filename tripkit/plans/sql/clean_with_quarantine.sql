-- Rejected raw rows with the first cleaning rule each fails.
WITH raw AS (SELECT * FROM yellow_feed UNION ALL SELECT * FROM green_feed),
a AS (SELECT *, CAST(CASE WHEN isnan(fare_amount) THEN 0 ELSE ceil(fare_amount) END AS BIGINT) AS amt FROM raw),
r AS (SELECT * EXCLUDE (amt), CASE WHEN NOT coalesce(trip_distance > 0 AND amt > 0, false) THEN 'not_positive'
                                 WHEN coalesce(trip_distance < 5 AND amt > 100, false) THEN 'short_expensive' END AS reason FROM a)
SELECT * FROM r WHERE reason IS NOT NULL
