-- Active vehicles on the run day, and rides and revenue per vehicle.
SELECT city_id, coalesce(f.active_vehicles, 0) AS active_vehicles,
       coalesce(e.rides, 0) / f.active_vehicles AS rides_per_vehicle,
       coalesce(e.cost - e.bonus + e.sales - e.price, 0) / f.active_vehicles AS revenue_per_vehicle
FROM report_days
LEFT JOIN active_fleets f USING (day, city_id)
LEFT JOIN earning_days e USING (day, city_id)
WHERE day = DATE '2024-03-31'
