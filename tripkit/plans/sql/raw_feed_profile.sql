-- Missing values per feed and column.
SELECT 'yellow' AS feed, 'vendor' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE vendor IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count FROM yellow_feed
UNION ALL
SELECT 'yellow' AS feed, 'pickup_datetime' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE pickup_datetime IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count FROM yellow_feed
UNION ALL
SELECT 'yellow' AS feed, 'dropoff_datetime' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE dropoff_datetime IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count FROM yellow_feed
UNION ALL
SELECT 'yellow' AS feed, 'passenger_count' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE passenger_count IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count FROM yellow_feed
UNION ALL
SELECT 'yellow' AS feed, 'trip_distance' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE trip_distance IS NULL) AS null_count, count(*) FILTER (WHERE isnan(trip_distance)) AS nan_count FROM yellow_feed
UNION ALL
SELECT 'yellow' AS feed, 'pickup_longitude' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE pickup_longitude IS NULL) AS null_count, count(*) FILTER (WHERE isnan(pickup_longitude)) AS nan_count FROM yellow_feed
UNION ALL
SELECT 'yellow' AS feed, 'pickup_latitude' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE pickup_latitude IS NULL) AS null_count, count(*) FILTER (WHERE isnan(pickup_latitude)) AS nan_count FROM yellow_feed
UNION ALL
SELECT 'yellow' AS feed, 'rate_code' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE rate_code IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count FROM yellow_feed
UNION ALL
SELECT 'yellow' AS feed, 'store_and_forward' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE store_and_forward IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count FROM yellow_feed
UNION ALL
SELECT 'yellow' AS feed, 'dropoff_longitude' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE dropoff_longitude IS NULL) AS null_count, count(*) FILTER (WHERE isnan(dropoff_longitude)) AS nan_count FROM yellow_feed
UNION ALL
SELECT 'yellow' AS feed, 'dropoff_latitude' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE dropoff_latitude IS NULL) AS null_count, count(*) FILTER (WHERE isnan(dropoff_latitude)) AS nan_count FROM yellow_feed
UNION ALL
SELECT 'yellow' AS feed, 'payment_type' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE payment_type IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count FROM yellow_feed
UNION ALL
SELECT 'yellow' AS feed, 'fare_amount' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE fare_amount IS NULL) AS null_count, count(*) FILTER (WHERE isnan(fare_amount)) AS nan_count FROM yellow_feed
UNION ALL
SELECT 'yellow' AS feed, 'surcharge' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE surcharge IS NULL) AS null_count, count(*) FILTER (WHERE isnan(surcharge)) AS nan_count FROM yellow_feed
UNION ALL
SELECT 'yellow' AS feed, 'mta_tax' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE mta_tax IS NULL) AS null_count, count(*) FILTER (WHERE isnan(mta_tax)) AS nan_count FROM yellow_feed
UNION ALL
SELECT 'yellow' AS feed, 'tip_amount' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE tip_amount IS NULL) AS null_count, count(*) FILTER (WHERE isnan(tip_amount)) AS nan_count FROM yellow_feed
UNION ALL
SELECT 'yellow' AS feed, 'tolls_amount' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE tolls_amount IS NULL) AS null_count, count(*) FILTER (WHERE isnan(tolls_amount)) AS nan_count FROM yellow_feed
UNION ALL
SELECT 'yellow' AS feed, 'total_amount' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE total_amount IS NULL) AS null_count, count(*) FILTER (WHERE isnan(total_amount)) AS nan_count FROM yellow_feed
UNION ALL
SELECT 'green' AS feed, 'vendor' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE vendor IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count FROM green_feed
UNION ALL
SELECT 'green' AS feed, 'pickup_datetime' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE pickup_datetime IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count FROM green_feed
UNION ALL
SELECT 'green' AS feed, 'dropoff_datetime' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE dropoff_datetime IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count FROM green_feed
UNION ALL
SELECT 'green' AS feed, 'passenger_count' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE passenger_count IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count FROM green_feed
UNION ALL
SELECT 'green' AS feed, 'trip_distance' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE trip_distance IS NULL) AS null_count, count(*) FILTER (WHERE isnan(trip_distance)) AS nan_count FROM green_feed
UNION ALL
SELECT 'green' AS feed, 'pickup_longitude' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE pickup_longitude IS NULL) AS null_count, count(*) FILTER (WHERE isnan(pickup_longitude)) AS nan_count FROM green_feed
UNION ALL
SELECT 'green' AS feed, 'pickup_latitude' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE pickup_latitude IS NULL) AS null_count, count(*) FILTER (WHERE isnan(pickup_latitude)) AS nan_count FROM green_feed
UNION ALL
SELECT 'green' AS feed, 'rate_code' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE rate_code IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count FROM green_feed
UNION ALL
SELECT 'green' AS feed, 'store_and_forward' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE store_and_forward IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count FROM green_feed
UNION ALL
SELECT 'green' AS feed, 'dropoff_longitude' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE dropoff_longitude IS NULL) AS null_count, count(*) FILTER (WHERE isnan(dropoff_longitude)) AS nan_count FROM green_feed
UNION ALL
SELECT 'green' AS feed, 'dropoff_latitude' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE dropoff_latitude IS NULL) AS null_count, count(*) FILTER (WHERE isnan(dropoff_latitude)) AS nan_count FROM green_feed
UNION ALL
SELECT 'green' AS feed, 'payment_type' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE payment_type IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count FROM green_feed
UNION ALL
SELECT 'green' AS feed, 'fare_amount' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE fare_amount IS NULL) AS null_count, count(*) FILTER (WHERE isnan(fare_amount)) AS nan_count FROM green_feed
UNION ALL
SELECT 'green' AS feed, 'surcharge' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE surcharge IS NULL) AS null_count, count(*) FILTER (WHERE isnan(surcharge)) AS nan_count FROM green_feed
UNION ALL
SELECT 'green' AS feed, 'mta_tax' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE mta_tax IS NULL) AS null_count, count(*) FILTER (WHERE isnan(mta_tax)) AS nan_count FROM green_feed
UNION ALL
SELECT 'green' AS feed, 'tip_amount' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE tip_amount IS NULL) AS null_count, count(*) FILTER (WHERE isnan(tip_amount)) AS nan_count FROM green_feed
UNION ALL
SELECT 'green' AS feed, 'tolls_amount' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE tolls_amount IS NULL) AS null_count, count(*) FILTER (WHERE isnan(tolls_amount)) AS nan_count FROM green_feed
UNION ALL
SELECT 'green' AS feed, 'total_amount' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE total_amount IS NULL) AS null_count, count(*) FILTER (WHERE isnan(total_amount)) AS nan_count FROM green_feed
