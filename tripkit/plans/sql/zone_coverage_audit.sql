-- Trip codes without boundaries and boundary codes without trips.
WITH t AS (
  SELECT code AS postal_code, count(*) AS trip_rows FROM (
    SELECT DISTINCT rid, code FROM (
      SELECT row_number() OVER () AS rid, CAST(pickup_zip AS VARCHAR) AS a, CAST(dropoff_zip AS VARCHAR) AS b FROM taxi_trips
    ) UNPIVOT (code FOR side IN (a, b))) GROUP BY 1),
f AS (SELECT properties.postalCode AS postal_code, count(*) AS feature_count FROM zone_boundaries
      WHERE properties.postalCode IS NOT NULL GROUP BY 1)
SELECT coalesce(t.postal_code, f.postal_code) AS postal_code,
       CASE WHEN f.postal_code IS NULL THEN 'no_boundary' ELSE 'no_trips' END AS status,
       coalesce(t.trip_rows, 0) AS trip_rows, coalesce(f.feature_count, 0) AS feature_count
FROM t FULL OUTER JOIN f ON t.postal_code = f.postal_code
WHERE t.postal_code IS NULL OR f.postal_code IS NULL
