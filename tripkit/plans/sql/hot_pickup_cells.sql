-- Ten busiest pickup grid cells.
WITH raw AS (SELECT * FROM yellow_feed UNION ALL SELECT * FROM green_feed),
c AS (SELECT CAST(floor(pickup_longitude * 1000) AS BIGINT) AS cell_x, CAST(floor(pickup_latitude * 1000) AS BIGINT) AS cell_y, count(*) AS trips
      FROM raw WHERE pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL AND NOT isnan(pickup_longitude)
        AND NOT isnan(pickup_latitude) AND NOT (pickup_longitude = 0 AND pickup_latitude = 0) GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY trips DESC, cell_x, cell_y) AS INTEGER) AS rank, cell_x, cell_y, trips
FROM c ORDER BY 1 LIMIT 10
