-- Subscription sales spread by shares rounded half up to four decimals.
WITH shares AS (
    SELECT day, city_id, rides, coalesce(day_total, 0) AS total,
           CAST((100000 * rides // day_rides + 5) // 10 * 0.0001 AS DECIMAL(18, 4)) AS share
    FROM ride_days LEFT JOIN subscription_sales USING (day)
    WHERE day IS NOT NULL AND rides > 0
)
SELECT day, city_id, rides, share, total * share AS allocated,
       sum(total * share) OVER (PARTITION BY day) - total AS day_drift
FROM shares
