-- Subscription sales against list prices, and what days without rides leave unallocated.
WITH days AS (
    SELECT coalesce(s.day, p.day) AS day, coalesce(s.day_total, 0) AS paid,
           coalesce(p.starts, 0) AS starts, coalesce(p.day_total, 0) AS list_price
    FROM subscription_sales s FULL JOIN subscription_prices p ON s.day IS NOT DISTINCT FROM p.day
)
SELECT day, paid, starts, list_price, paid - list_price AS difference,
       coalesce(day_rides, 0) AS rides,
       if(day_rides > 0, 0, paid) AS unallocated_paid,
       if(day_rides > 0, 0, list_price) AS unallocated_price
FROM days LEFT JOIN (SELECT DISTINCT day, day_rides FROM ride_days) USING (day)
