-- Rides and their median length by city, weekday and hour.
WITH slots AS (
    SELECT city_id, CAST(isodow(day) AS INTEGER) AS weekday,
           CAST(hour(make_timestamp(start_time * 1000000)) AS INTEGER) AS hour, count(*) AS rides,
           median(duration) FILTER (duration > 0) AS median_seconds
    FROM city_rides WHERE day IS NOT NULL AND ride_amount IS NOT NULL GROUP BY 1, 2, 3
)
SELECT city_id, weekday, hour, rides, rides / sum(rides) OVER (PARTITION BY city_id) AS share,
       median_seconds
FROM slots
