-- Trips delivered more than once.
WITH v AS (SELECT *, count(*) AS c FROM taxi_trips GROUP BY ALL)
SELECT trip_id, sum(c)::BIGINT AS copies, count(*) AS versions, min(received_at) AS first_received,
       max(received_at) AS last_received
FROM v GROUP BY 1 HAVING sum(c) > 1
