-- Share of stored-and-forwarded trips per vendor.
WITH raw AS (SELECT * FROM yellow_feed UNION ALL SELECT * FROM green_feed)
SELECT vendor, count(*) AS trips, count(*) FILTER (WHERE store_and_forward = 'Y') AS stored,
       count(*) FILTER (WHERE store_and_forward = 'Y') / count(*) AS stored_share
FROM raw GROUP BY 1
