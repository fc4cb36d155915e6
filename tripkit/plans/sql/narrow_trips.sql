-- Both feeds narrowed to the cleaning columns.
WITH raw AS (SELECT * FROM yellow_feed UNION ALL SELECT * FROM green_feed)
SELECT vendor, passenger_count, trip_distance, fare_amount AS amount, total_amount AS total, tolls_amount AS tolls FROM raw
