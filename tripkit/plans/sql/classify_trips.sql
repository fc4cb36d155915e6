-- Every raw row with passenger type, toll flag and rounded-up fare.
WITH raw AS (SELECT * FROM yellow_feed UNION ALL SELECT * FROM green_feed)
SELECT vendor, CASE WHEN passenger_count > 1 THEN 'multi' ELSE 'single' END AS passenger_type, coalesce(tolls_amount > 0, false) AS has_tolls, trip_distance AS distance, CAST(CASE WHEN isnan(fare_amount) THEN 0 ELSE ceil(fare_amount) END AS BIGINT) AS amount FROM raw
