WITH zones AS (
  SELECT trip_id, pickup_zip FROM taxi_trips
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC NULLS LAST, pickup_zip DESC NULLS LAST) = 1
), payments AS (
  SELECT * FROM trip_payments QUALIFY row_number() OVER (PARTITION BY payment_id) = 1
), report AS (
  SELECT pickup_zip, vendor, count(DISTINCT trip_id) AS trips,
    round(coalesce(sum(fare_amount), 0), 2) AS fare_total, round(coalesce(sum(tip_amount), 0), 2) AS tip_total
  FROM payments JOIN zones USING (trip_id)
  GROUP BY ALL
)
SELECT *, CASE WHEN fare_total > 0 THEN tip_total / fare_total END AS tip_rate FROM report
