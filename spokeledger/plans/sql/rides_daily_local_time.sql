-- The ride rollup by Berlin's calendar days.
WITH local_rides AS (
    SELECT *, CAST(timezone('Europe/Berlin', to_timestamp(start_time)) AS DATE) AS local_day
    FROM city_rides
)
SELECT local_day AS day, city_id, count(ride_amount) AS rides, sum(ride_amount) AS cost,
       count(ride_amount) FILTER (local_day <> local_rides.day) AS shifted_rides
FROM local_rides GROUP BY local_day, city_id
