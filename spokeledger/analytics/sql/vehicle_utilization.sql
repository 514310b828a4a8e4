-- Every vehicle's use through the run day.
WITH usage AS (
    SELECT v.vehicle_id, v.city_id, count(ride_amount) AS rides, coalesce(sum(ride_amount), 0) AS cost,
           coalesce(sum(duration), 0) / 60 AS ride_minutes, count(DISTINCT day) AS ride_days,
           CAST(DATE '2024-03-31' - max(day) AS INTEGER) AS idle_days
    FROM vehicles v LEFT JOIN city_rides r ON r.vehicle_id = v.vehicle_id AND r.day <= DATE '2024-03-31'
    GROUP BY v.vehicle_id, v.city_id
)
SELECT *, rides / nullif(avg(rides) OVER (PARTITION BY city_id), 0) AS relative_use FROM usage
