-- Per pickup zone, trips ending in the same zone and their share.
SELECT pickup_zip, count(*) AS trips, count(*) FILTER (WHERE dropoff_zip = pickup_zip) AS local_trips,
       count(*) FILTER (WHERE dropoff_zip = pickup_zip) / count(*) AS local_share
FROM taxi_trips WHERE pickup_zip IS NOT NULL GROUP BY 1
