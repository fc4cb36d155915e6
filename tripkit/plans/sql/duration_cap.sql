-- Timed trips under the 200-minute cap.
WITH timed AS (SELECT trip_id, round(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60.0, 2) AS duration_min,
                      strftime(tpep_pickup_datetime, '%a') AS day_of_week FROM taxi_trips)
SELECT * FROM timed WHERE duration_min < 200
