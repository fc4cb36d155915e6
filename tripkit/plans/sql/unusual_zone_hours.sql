-- Hours of the month in which a zone's pickups are far from the median of that hour of the week.
WITH counts AS (
    SELECT pickup_zip, date_trunc('hour', tpep_pickup_datetime) AS hour_start, count(*) AS n FROM taxi_trips
    WHERE pickup_zip IS NOT NULL AND tpep_pickup_datetime >= '2024-03-01 00:00:00+00' AND tpep_pickup_datetime < '2024-04-01 00:00:00+00'
    GROUP BY ALL
), grid AS (
    SELECT z.pickup_zip, h.hour_start, coalesce(c.n, 0) AS trip_count
    FROM (SELECT DISTINCT pickup_zip FROM counts) z
    CROSS JOIN (SELECT unnest(generate_series(TIMESTAMPTZ '2024-03-01 00:00:00+00', TIMESTAMPTZ '2024-03-31 23:00:00+00', INTERVAL 1 HOUR)) AS hour_start) h
    LEFT JOIN counts c ON c.pickup_zip = z.pickup_zip AND c.hour_start = h.hour_start
), judged AS (
    SELECT *, median(trip_count) OVER (PARTITION BY pickup_zip, isodow(hour_start), hour(hour_start)) AS usual_trips FROM grid
)
SELECT pickup_zip, hour_start, trip_count, usual_trips::DOUBLE AS usual_trips
FROM judged WHERE abs(trip_count - usual_trips) > 4 * sqrt(greatest(usual_trips, 1))
