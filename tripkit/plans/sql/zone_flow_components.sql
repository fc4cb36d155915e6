-- Zones grouped by links of at least 10 trips (both directions together), each with the
-- smallest zone of its component and the component's size.
WITH RECURSIVE
z AS (SELECT pickup_zip AS n FROM taxi_trips WHERE pickup_zip IS NOT NULL
      UNION SELECT dropoff_zip FROM taxi_trips WHERE dropoff_zip IS NOT NULL),
w AS (SELECT least(pickup_zip, dropoff_zip) AS a, greatest(pickup_zip, dropoff_zip) AS b, count(*) AS c
      FROM taxi_trips WHERE pickup_zip IS NOT NULL AND dropoff_zip IS NOT NULL AND pickup_zip <> dropoff_zip
      GROUP BY 1, 2),
e AS (SELECT a, b FROM w WHERE c >= 10 UNION SELECT b, a FROM w WHERE c >= 10),
r(n, m) AS (SELECT n, n FROM z UNION SELECT r.n, e.b FROM r JOIN e ON r.m = e.a),
c AS (SELECT n AS zip_code, min(m) AS component_id FROM r GROUP BY 1)
SELECT zip_code, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM c
