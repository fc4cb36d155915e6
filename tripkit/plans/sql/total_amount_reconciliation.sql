-- Trips per feed and difference between total and the sum of its charges.
WITH f AS (SELECT 'yellow' AS feed, * FROM yellow_feed UNION ALL SELECT 'green' AS feed, * FROM green_feed)
SELECT feed, CAST(round(total_amount - (fare_amount + surcharge + mta_tax + tip_amount + tolls_amount), 2) AS DECIMAL(12, 2)) AS difference,
       count(*) AS trips
FROM f
WHERE total_amount IS NOT NULL AND NOT isnan(total_amount) AND fare_amount IS NOT NULL AND NOT isnan(fare_amount)
  AND surcharge IS NOT NULL AND NOT isnan(surcharge) AND mta_tax IS NOT NULL AND NOT isnan(mta_tax)
  AND tip_amount IS NOT NULL AND NOT isnan(tip_amount) AND tolls_amount IS NOT NULL AND NOT isnan(tolls_amount)
GROUP BY 1, 2
