-- Getis-Ord score of every cell of the grid over place and day that holds pickups.
WITH cell AS (
    SELECT floor(100 * pickup_longitude)::BIGINT AS cell_x, floor(100 * pickup_latitude)::BIGINT AS cell_y, pickup_datetime::DATE AS pickup_date
    FROM (SELECT * FROM yellow_feed UNION ALL SELECT * FROM green_feed)
    WHERE NOT isnan(pickup_longitude) AND NOT isnan(pickup_latitude)
), counts AS (
    SELECT *, count(*) AS trips FROM cell
    WHERE cell_x BETWEEN -7430 AND -7361 AND cell_y BETWEEN 4040 AND 4099 AND pickup_date BETWEEN '2024-03-01' AND '2024-03-31'
    GROUP BY ALL
), total AS (
    SELECT 130200 AS size, sum(trips) / 130200 AS m, sqrt(sum(trips * trips) / 130200 - (sum(trips) / 130200) ** 2) AS s FROM counts
), near AS (
    SELECT a.cell_x, a.cell_y, a.pickup_date, a.trips, sum(b.trips) AS x,
           (3 - (a.cell_x IN (-7430, -7361))::INT) * (3 - (a.cell_y IN (4040, 4099))::INT) * (3 - (a.pickup_date IN ('2024-03-01', '2024-03-31'))::INT) AS n
    FROM counts a JOIN counts b ON abs(a.cell_x - b.cell_x) <= 1 AND abs(a.cell_y - b.cell_y) <= 1 AND abs(a.pickup_date - b.pickup_date) <= 1
    GROUP BY ALL
)
SELECT cell_x, cell_y, pickup_date, trips, (x - m * n) / (s * sqrt((size * n - n * n) / (size - 1))) AS z_score
FROM near, total
