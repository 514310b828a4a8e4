-- Rides by the city of their vehicle's last heartbeat before them.
WITH sightings AS (
    SELECT vehicle_id, heart_time, arg_max(city_id, beat_id) AS seen_in FROM vehicle_heartbeats
    WHERE city_id IS NOT NULL AND heart_time IS NOT NULL GROUP BY vehicle_id, heart_time
),
placed AS (
    SELECT r.day, r.ride_amount, r.city_id AS city_now, coalesce(s.seen_in, r.city_id) AS city_id
    FROM city_rides r
    ASOF LEFT JOIN sightings s ON s.vehicle_id = r.vehicle_id AND s.heart_time <= r.start_time
    WHERE r.day IS NOT NULL
)
SELECT day, city_id, count(ride_amount) AS rides, coalesce(sum(ride_amount), 0) AS cost,
       count(ride_amount) FILTER (city_id IS DISTINCT FROM city_now) AS moved_rides
FROM placed GROUP BY day, city_id
