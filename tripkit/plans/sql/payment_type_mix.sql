-- Trips per feed and payment code with the code's share of the feed.
WITH f AS (SELECT 'yellow' AS feed, * FROM yellow_feed UNION ALL SELECT 'green' AS feed, * FROM green_feed), c AS (SELECT feed, payment_type, count(*) AS trips FROM f GROUP BY 1, 2)
SELECT feed, payment_type, trips, trips / sum(trips) OVER (PARTITION BY feed) AS share FROM c
