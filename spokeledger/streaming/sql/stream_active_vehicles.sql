-- Each vehicle's last heartbeat up to the run time, counted per city.
WITH states AS (
    SELECT * FROM vehicle_heartbeats WHERE heart_time <= epoch(TIMESTAMP '2024-03-31 23:30:00')
    QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY heart_time DESC, beat_id DESC) = 1
)
SELECT city_id, count(*) AS known_vehicles,
       count(*) FILTER (
           error_status IN (0, 7) AND heart_time >= epoch(DATE '2024-03-31')
           AND gps_time < epoch(TIMESTAMP '2024-03-31 23:30:00') + 900
       ) AS usable_vehicles,
       if(usable_vehicles > 10, usable_vehicles, 0) AS active_vehicles
FROM states GROUP BY city_id
