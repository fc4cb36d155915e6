-- For each hour, the greatest number of trips under way at one instant, and the mean.
WITH current_trip AS (
    SELECT tpep_pickup_datetime AS s, tpep_dropoff_datetime AS e FROM taxi_trips
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC, s DESC NULLS LAST, e DESC NULLS LAST) = 1
), counted AS (
    SELECT epoch_us(s) AS s, epoch_us(e) AS e FROM current_trip
    WHERE round(date_diff('second', s, e) / 60.0, 2) > 0 AND round(date_diff('second', s, e) / 60.0, 2) < 200
), part AS (
    SELECT h, greatest(s, h * 3600000000) AS s, least(e, (h + 1) * 3600000000) AS e
    FROM (SELECT *, unnest(range(s // 3600000000, (e - 1) // 3600000000 + 1)) AS h FROM counted)
), running AS (
    -- Trips that end at an instant are no longer under way when others begin.
    SELECT h, sum(step) OVER (PARTITION BY h ORDER BY instant, step) AS under_way
    FROM (SELECT h, s AS instant, 1 AS step FROM part UNION ALL SELECT h, e, -1 FROM part)
)
SELECT make_timestamptz(h * 3600000000) AS hour_start, peak AS peak_trips, mean AS mean_trips
FROM (SELECT h, max(under_way)::BIGINT AS peak FROM running GROUP BY h)
JOIN (SELECT h, sum(e - s) / 3600000000.0 AS mean FROM part GROUP BY h) USING (h)
