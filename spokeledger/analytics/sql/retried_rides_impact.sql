-- Days and cities in which a ride is stored more than once, under different ids.
WITH numbered AS (
    SELECT *, rider_id IS NOT NULL AND vehicle_id IS NOT NULL AND row_number() OVER (
               PARTITION BY rider_id, vehicle_id, start_time, duration, ride_amount
           ) > 1 AS retry
    FROM city_rides WHERE start_time IS NOT NULL AND ride_amount IS NOT NULL
)
SELECT day, city_id, count(*) AS rides_as_stored, count(*) FILTER (retry) AS extra_rides,
       sum(ride_amount) AS cost_as_stored, sum(ride_amount) FILTER (retry) AS extra_cost
FROM numbered GROUP BY day, city_id HAVING bool_or(retry)
