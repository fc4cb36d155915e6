-- Sorted geometries and feature count per postal code.
SELECT properties.postalCode AS postal_code,
       coalesce(list_sort(list(geometry) FILTER (WHERE geometry IS NOT NULL)), []) AS geometries,
       count(*) AS feature_count
FROM zone_boundaries WHERE properties.postalCode IS NOT NULL GROUP BY 1
