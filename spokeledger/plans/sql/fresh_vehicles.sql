-- Usable vehicles heard from on the run day whose position is under 900 seconds old.
SELECT vehicle_id, city_id,
       strftime(make_timestamp(gps_time * 1000000), '%Y-%m-%d %H:%M:%S') AS position_time,
       CAST(epoch(TIMESTAMP '2024-03-31 23:30:00') - gps_time AS BIGINT) AS age_seconds,
       count(*) OVER (PARTITION BY city_id) AS city_fresh_vehicles
FROM vehicles
WHERE error_status IN (0, 7)
  AND heart_time >= epoch(DATE '2024-03-31') AND heart_time < epoch(DATE '2024-04-01')
  AND age_seconds BETWEEN 0 AND 899
