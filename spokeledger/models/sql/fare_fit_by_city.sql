-- The least-squares line of fare on minutes, from each ride's distance to its city's means.
WITH centred AS (
    SELECT city_id, duration, ride_amount,
           duration / 60 - avg(duration / 60) OVER city AS x,
           ride_amount - avg(ride_amount) OVER city AS y
    FROM city_rides WHERE ride_amount > 0 AND duration BETWEEN 1 AND 7200
    WINDOW city AS (PARTITION BY city_id)
),
lines AS (
    SELECT city_id, count(*) AS rides,
           if(count(DISTINCT duration) > 1, sum(x * y) / sum(x * x), NULL) AS per_minute,
           avg(ride_amount) - per_minute * avg(duration / 60) AS base_fare,
           if(count(DISTINCT ride_amount) > 1, per_minute * sum(x * y) / sum(y * y), NULL) AS r_squared
    FROM centred GROUP BY city_id
)
SELECT city_id, rides, base_fare, per_minute, r_squared FROM lines
