-- Riders and days whose distinct subscription sales and distinct starts differ in number.
WITH sold AS (
    SELECT CAST(trade_time AS DATE) AS day, rider_id, count(*) AS number, sum(amount) AS money
    FROM (SELECT DISTINCT * FROM trades WHERE trade_type = 6 AND status = 1) GROUP BY ALL
),
started AS (
    SELECT CAST(start_time AS DATE) AS day, rider_id, count(*) AS number, sum(price) AS money
    FROM (SELECT DISTINCT * FROM subscription_starts) LEFT JOIN subscription_plans USING (plan_id)
    GROUP BY ALL
)
SELECT day, rider_id, coalesce(sold.number, 0) AS sales, coalesce(sold.money, 0) AS paid,
       coalesce(started.number, 0) AS starts, coalesce(started.money, 0) AS list_price
FROM sold FULL JOIN started USING (day, rider_id)
WHERE day IS NOT NULL AND rider_id IS NOT NULL AND sales <> starts
