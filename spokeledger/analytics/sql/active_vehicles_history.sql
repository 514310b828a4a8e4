-- Vehicles that were active by their last heartbeat of each day.
WITH closing AS (
    SELECT *, CAST(make_timestamp(heart_time * 1000000) AS DATE) AS day FROM vehicle_heartbeats
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, day ORDER BY heart_time DESC, beat_id DESC) = 1
),
fleets AS (
    SELECT day, city_id, count(*) AS fleet FROM closing
    WHERE error_status IN (0, 7) AND gps_time < epoch(day + 1) + 900
    GROUP BY day, city_id HAVING count(*) > 10
)
SELECT day, city_id, coalesce(fleet, 0) AS active_vehicles, coalesce(r.rides, 0) AS rides,
       coalesce(r.rides, 0) / fleet AS rides_per_vehicle
FROM report_days LEFT JOIN fleets USING (day, city_id) LEFT JOIN ride_days r USING (day, city_id)
