-- The heartbeats at which a vehicle turns faulty, each with the next change of state.
WITH beats AS (
    SELECT DISTINCT *, error_status NOT IN (0, 7) AS faulty FROM vehicle_heartbeats
    WHERE heart_time IS NOT NULL AND error_status IS NOT NULL
),
changes AS (
    SELECT *, row_number() OVER history AS place, count(*) OVER (PARTITION BY vehicle_id) AS places
    FROM beats WINDOW history AS (PARTITION BY vehicle_id ORDER BY heart_time, beat_id)
    QUALIFY faulty <> lag(faulty, 1, false) OVER history
)
SELECT vehicle_id, (row_number() OVER history + 1) // 2 AS spell_number, heart_time AS start_time,
       lead(heart_time) OVER history AS end_time, end_time - heart_time AS seconds,
       coalesce(lead(place) OVER history, places + 1) - place AS heartbeats, city_id, error_status
FROM changes WINDOW history AS (PARTITION BY vehicle_id ORDER BY place)
QUALIFY faulty
