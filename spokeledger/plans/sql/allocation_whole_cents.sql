-- Subscription sales spread in whole cents by the largest remainder method.
WITH stakes AS (
    SELECT day, city_id, rides, day_rides, CAST(coalesce(day_total, 0) * 100 AS HUGEINT) AS cents
    FROM ride_days LEFT JOIN subscription_sales USING (day)
    WHERE day IS NOT NULL AND rides > 0
),
quotas AS (
    SELECT *, (cents * rides % day_rides + day_rides) % day_rides AS remainder,
           (cents * rides - remainder) // day_rides AS quota
    FROM stakes
),
queue AS (
    SELECT *, cents - sum(quota) OVER (PARTITION BY day) AS left_over,
           row_number() OVER (PARTITION BY day ORDER BY remainder DESC, city_id NULLS LAST) AS place
    FROM quotas
)
SELECT day, city_id, rides,
       CAST(CAST(quota + if(place <= left_over, 1, 0) AS DECIMAL(36, 0)) * 0.01 AS DECIMAL(38, 2))
           AS allocated
FROM queue
