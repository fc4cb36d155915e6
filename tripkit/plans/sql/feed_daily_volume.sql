-- Rows and distinct vendors per feed and pickup date.
WITH f AS (SELECT 'yellow' AS feed, * FROM yellow_feed UNION ALL SELECT 'green' AS feed, * FROM green_feed)
SELECT feed, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips, count(DISTINCT vendor) AS vendors FROM f GROUP BY 1, 2
