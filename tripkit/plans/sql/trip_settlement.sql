WITH latest AS (
  SELECT trip_id, fare_amount AS trip_fare FROM taxi_trips
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC NULLS LAST, fare_amount DESC NULLS LAST) = 1
), payment AS (SELECT DISTINCT ON (payment_id) * FROM trip_payments),
paid AS (
  SELECT trip_id, count(*) AS payments, coalesce(sum(fare_amount), 0) AS fare, coalesce(sum(tip_amount), 0) AS tip,
         bool_or(fare_amount IS NULL OR isnan(fare_amount)) AS unclear
  FROM payment WHERE trip_id IS NOT NULL GROUP BY trip_id
)
SELECT coalesce(l.trip_id, p.trip_id) AS trip_id, trip_fare, round(coalesce(fare, 0), 2) AS paid_fare,
       round(coalesce(tip, 0), 2) AS paid_tip, coalesce(payments, 0) AS payments,
       CASE WHEN l.trip_id IS NULL THEN 'no_trip' WHEN payments IS NULL THEN 'unpaid'
            WHEN trip_fare IS NULL OR isnan(trip_fare) OR unclear THEN 'unknown'
            WHEN abs(round(fare, 2) - trip_fare) < 0.005 THEN 'settled'
            WHEN round(fare, 2) < trip_fare THEN 'underpaid' ELSE 'overpaid' END AS status
FROM latest l FULL JOIN paid p ON l.trip_id = p.trip_id
