-- Exact repeated rows within each feed.
WITH f AS (SELECT 'yellow' AS feed, * FROM yellow_feed UNION ALL SELECT 'green' AS feed, * FROM green_feed),
g AS (SELECT *, count(*) AS c FROM f GROUP BY ALL)
SELECT feed, CAST(sum(c) AS BIGINT) AS rows, count(*) AS distinct_rows, CAST(sum(c) - count(*) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE c > 1) AS groups_repeated
FROM g GROUP BY 1
