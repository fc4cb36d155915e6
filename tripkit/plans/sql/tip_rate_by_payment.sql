-- Tipped share and mean tip rate per payment code over trips with a positive fare.
WITH raw AS (SELECT * FROM yellow_feed UNION ALL SELECT * FROM green_feed)
SELECT payment_type, count(*) AS trips, avg(CASE WHEN tip_amount > 0 THEN 1.0 ELSE 0.0 END) AS tipped_share,
       avg(tip_amount / fare_amount) AS avg_tip_rate
FROM raw WHERE fare_amount > 0 AND NOT isnan(fare_amount) AND tip_amount IS NOT NULL GROUP BY 1
