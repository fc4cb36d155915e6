-- Clean trips per vendor with mean distance and fare, toll and multi-passenger shares.
WITH raw AS (SELECT * FROM yellow_feed UNION ALL SELECT * FROM green_feed), c AS (SELECT vendor, CASE WHEN passenger_count > 1 THEN 'multi' ELSE 'single' END AS passenger_type, coalesce(tolls_amount > 0, false) AS has_tolls, trip_distance AS distance, CAST(CASE WHEN isnan(fare_amount) THEN 0 ELSE ceil(fare_amount) END AS BIGINT) AS amount FROM raw), k AS (SELECT * FROM c WHERE distance > 0 AND amount > 0 AND NOT (distance < 5 AND amount > 100))
SELECT vendor, count(*) AS trips, avg(distance) AS avg_distance, avg(amount) AS avg_amount,
       avg(CAST(has_tolls AS DOUBLE)) AS toll_share, avg(CASE WHEN passenger_type = 'multi' THEN 1.0 ELSE 0.0 END) AS multi_share
FROM k GROUP BY 1
