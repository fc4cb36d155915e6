-- Directed zone pairs carrying at least 0.2% of trips with known zones (exact counts).
WITH k AS (SELECT * FROM taxi_trips WHERE pickup_zip IS NOT NULL AND dropoff_zip IS NOT NULL),
p AS (SELECT pickup_zip, dropoff_zip, count(*) AS est_count FROM k GROUP BY 1, 2)
SELECT * FROM p WHERE est_count >= 0.002 * (SELECT count(*) FROM k)
