-- Each trip's newest version with its payments and zone names.
WITH latest AS (
    SELECT * FROM taxi_trips
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC, tpep_pickup_datetime DESC NULLS LAST,
        tpep_dropoff_datetime DESC NULLS LAST, trip_distance DESC NULLS LAST, fare_amount DESC NULLS LAST,
        pickup_zip DESC NULLS LAST, dropoff_zip DESC NULLS LAST) = 1
), payment AS (
    SELECT DISTINCT ON (payment_id) * FROM trip_payments
), paid AS (
    SELECT trip_id, count(*) AS payments, arg_min_null(vendor, payment_id) AS vendor, arg_min_null(payment_type, payment_id) AS payment_type,
           sum(fare_amount) AS fare, sum(tip_amount) AS tip
    FROM payment WHERE trip_id IS NOT NULL GROUP BY trip_id
), area AS (
    SELECT properties.postalCode AS code, min(properties.name) AS name FROM zone_boundaries GROUP BY ALL
)
SELECT l.trip_id, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount, pickup_zip, dropoff_zip,
       a.name AS pickup_area, b.name AS dropoff_area, vendor, payment_type, coalesce(payments, 0) AS payments,
       round(coalesce(fare, 0), 2) AS paid_fare, round(coalesce(tip, 0), 2) AS paid_tip
FROM latest l
LEFT JOIN paid p ON p.trip_id = l.trip_id
LEFT JOIN area a ON a.code = pickup_zip::VARCHAR
LEFT JOIN area b ON b.code = dropoff_zip::VARCHAR
