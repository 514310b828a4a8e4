-- Rides by the pair of vehicle city and home city.
WITH pairs AS (
    SELECT r.city_id AS vehicle_city_id, s.city_id AS rider_city_id, count(ride_amount) AS rides,
           coalesce(sum(ride_amount), 0) AS cost, count(DISTINCT r.rider_id) AS riders
    FROM city_rides r LEFT JOIN signups s ON s.rider_id = r.rider_id GROUP BY 1, 2
)
SELECT *, rides / nullif(sum(rides) OVER (PARTITION BY vehicle_city_id), 0) AS share FROM pairs
