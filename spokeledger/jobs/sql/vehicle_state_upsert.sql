-- Each vehicle's best heartbeat where that is newer than its row, and else the row.
WITH best AS (
    SELECT vehicle_id, city_id, heart_time, gps_time, error_status, beat_id
    FROM vehicle_heartbeats WHERE heart_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY heart_time DESC, beat_id DESC) = 1
),
winners AS (
    SELECT * FROM best b ANTI JOIN vehicles v ON v.vehicle_id = b.vehicle_id AND v.heart_time >= b.heart_time
)
SELECT * FROM winners
UNION ALL
SELECT *, NULL FROM vehicles ANTI JOIN winners USING (vehicle_id)
