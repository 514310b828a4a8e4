-- The ride rollup with the change feed applied, less the rollup without it, where the two differ.
-- uses ride_changes_merge
WITH merged_days AS (
    SELECT CAST(make_timestamp(start_time * 1000000) AS DATE) AS day, city_id,
           count(ride_amount) AS rides, sum(ride_amount) AS cost, sum(discount) AS bonus
    FROM ride_changes_merge LEFT JOIN vehicles USING (vehicle_id)
    WHERE ride_status <> 5 GROUP BY ALL
)
SELECT coalesce(m.day, r.day) AS day, coalesce(m.city_id, r.city_id) AS city_id,
       coalesce(m.rides, 0) - coalesce(r.rides, 0) AS rides_change,
       coalesce(m.cost, 0) - coalesce(r.cost, 0) AS cost_change,
       coalesce(m.bonus, 0) - coalesce(r.bonus, 0) AS bonus_change
FROM merged_days m FULL JOIN ride_days r
  ON m.day IS NOT DISTINCT FROM r.day AND m.city_id IS NOT DISTINCT FROM r.city_id
WHERE rides_change <> 0 OR cost_change <> 0 OR bonus_change <> 0
