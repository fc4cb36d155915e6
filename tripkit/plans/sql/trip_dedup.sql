-- Distinct rows of the trips table.
SELECT DISTINCT * FROM taxi_trips
