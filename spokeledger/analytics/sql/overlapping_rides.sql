-- Of all earlier rides of the vehicle that are still under way, the one that ends last.
WITH timed AS (
    SELECT *, start_time + duration AS end_time FROM rides WHERE ride_status <> 5 AND duration > 0
)
SELECT r.ride_id, r.vehicle_id, o.ride_id AS other_ride_id,
       least(r.end_time, o.end_time) - r.start_time AS overlap_seconds,
       coalesce(r.rider_id = o.rider_id, false) AS same_rider
FROM timed r JOIN timed o
  ON o.vehicle_id = r.vehicle_id AND o.start_time <= r.start_time AND r.start_time < o.end_time
WHERE o.start_time < r.start_time OR o.ride_id < r.ride_id
QUALIFY row_number() OVER (PARTITION BY r.ride_id ORDER BY o.end_time DESC, o.ride_id) = 1
