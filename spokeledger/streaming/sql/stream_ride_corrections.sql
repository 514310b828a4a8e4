-- The rollup of the rides as they stand after all changes.
-- uses ride_changes_merge
SELECT CAST(make_timestamp(start_time * 1000000) AS DATE) AS day, city_id,
       count(ride_amount) AS rides, coalesce(sum(ride_amount), 0) AS cost,
       count(*) FILTER (ride_status = 2) AS debt_rides
FROM ride_changes_merge LEFT JOIN vehicles USING (vehicle_id)
WHERE start_time IS NOT NULL AND ride_status <> 5 GROUP BY 1, 2
