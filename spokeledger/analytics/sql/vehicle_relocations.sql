-- Heartbeats that name another city than the vehicle's last one with a city.
WITH sightings AS (
    SELECT *, lag(city_id) OVER (PARTITION BY vehicle_id ORDER BY heart_time, beat_id) AS before
    FROM vehicle_heartbeats WHERE city_id IS NOT NULL AND heart_time IS NOT NULL
)
SELECT CAST(date_trunc('month', make_timestamp(heart_time * 1000000)) AS DATE) AS month,
       before AS from_city_id, city_id AS to_city_id, count(*) AS moves,
       count(DISTINCT vehicle_id) AS vehicles
FROM sightings WHERE before <> city_id GROUP BY 1, 2, 3
