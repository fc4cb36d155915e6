-- Drop-off zone report of every request, after the trip filter that its description states.
WITH phrases AS (
    SELECT request_id,
           unnest(string_split(trim(regexp_replace(lower(coalesce(description, '')), '\s+', ' ', 'g')), ' and ')) AS phrase
    FROM filter_requests
), parsed AS (
    SELECT request_id, phrase,
           regexp_extract(phrase, '^(longer|shorter) than ([0-9.]+) (mile|minute)s?$', ['side', 'size', 'unit']) AS span,
           regexp_extract(phrase, '^(from|to) ([0-9]+)$', ['side', 'zip']) AS place,
           regexp_extract(phrase, '^on (weekday|weekend|mon|tues|wednes|thurs|fri|satur|sun)(day)?s?$', 1) AS day
    FROM phrases
), unread AS (
    SELECT request_id, string_agg(phrase, ', ') AS not_understood
    FROM parsed
    WHERE phrase <> '' AND span.side = '' AND place.side = '' AND day = ''
    GROUP BY request_id
), timed AS (
    SELECT *,
           round(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60.0, 2) AS duration_min,
           isodow(tpep_pickup_datetime) AS dow,
           row_number() OVER () AS trip
    FROM taxi_trips
), fits AS (
    SELECT p.request_id, t.trip
    FROM parsed p, timed t
    WHERE t.duration_min < 200
    GROUP BY p.request_id, t.trip
    HAVING bool_and(coalesce(CASE
        WHEN p.phrase = '' THEN true
        WHEN p.span.side <> '' THEN
            CASE WHEN p.span.unit = 'mile' THEN t.trip_distance ELSE t.duration_min END * CASE WHEN p.span.side = 'longer' THEN 1 ELSE -1 END
            > TRY_CAST(p.span.size AS DOUBLE) * CASE WHEN p.span.side = 'longer' THEN 1 ELSE -1 END
        WHEN p.place.side = 'from' THEN t.pickup_zip = TRY_CAST(p.place.zip AS INT)
        WHEN p.place.side = 'to' THEN t.dropoff_zip = TRY_CAST(p.place.zip AS INT)
        WHEN p.day = 'weekday' THEN t.dow < 6
        WHEN p.day = 'weekend' THEN t.dow >= 6
        ELSE t.dow = list_position(['mon', 'tues', 'wednes', 'thurs', 'fri', 'satur', 'sun'], p.day)
    END, false))
), report AS (
    SELECT f.request_id, t.dropoff_zip, avg(t.duration_min) AS minutes, count(*) AS trips, avg(t.trip_distance) AS miles
    FROM fits f JOIN timed t USING (trip)
    WHERE f.request_id NOT IN (SELECT request_id FROM unread)
    GROUP BY f.request_id, t.dropoff_zip
)
SELECT q.request_id, u.not_understood, r.dropoff_zip AS zip_code, r.minutes AS avg_trip_duration,
       CASE WHEN u.not_understood IS NULL THEN coalesce(r.trips, 0) END AS trip_count, r.miles AS avg_trip_distance
FROM filter_requests q
LEFT JOIN unread u USING (request_id)
LEFT JOIN report r USING (request_id)
