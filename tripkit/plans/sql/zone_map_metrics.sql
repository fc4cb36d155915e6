-- Drop-off zone report with boundary geometries per zone.
WITH timed AS (SELECT *, round(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60.0, 2) AS duration_min FROM taxi_trips),
r AS (SELECT dropoff_zip AS zip_code, avg(duration_min) AS avg_trip_duration, count(*) AS trip_count, avg(trip_distance) AS avg_trip_distance
      FROM timed WHERE duration_min < 200 GROUP BY 1),
b AS (SELECT properties.postalCode AS code, coalesce(list_sort(list(geometry) FILTER (WHERE geometry IS NOT NULL)), []) AS geometries
      FROM zone_boundaries WHERE properties.postalCode IS NOT NULL GROUP BY 1)
SELECT r.*, b.geometries FROM r LEFT JOIN b ON CAST(r.zip_code AS VARCHAR) = b.code
