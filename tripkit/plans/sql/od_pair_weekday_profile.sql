-- Trips per weekday of directed zone pairs with at least 10 trips.
WITH t AS (SELECT pickup_zip, dropoff_zip, strftime(tpep_pickup_datetime, '%a') AS d FROM taxi_trips
           WHERE pickup_zip IS NOT NULL AND dropoff_zip IS NOT NULL)
SELECT pickup_zip, dropoff_zip,
  count(*) FILTER (WHERE d = 'Mon') AS mon, count(*) FILTER (WHERE d = 'Tue') AS tue,
  count(*) FILTER (WHERE d = 'Wed') AS wed, count(*) FILTER (WHERE d = 'Thu') AS thu,
  count(*) FILTER (WHERE d = 'Fri') AS fri, count(*) FILTER (WHERE d = 'Sat') AS sat,
  count(*) FILTER (WHERE d = 'Sun') AS sun, count(*) AS total
FROM t GROUP BY 1, 2 HAVING count(*) >= 10
