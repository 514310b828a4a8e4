-- The exponential moving average of daily fares, written out as a weighted sum.
WITH daily AS (
    SELECT day, city_id, coalesce(cost, 0) AS cost, if(day = DATE '2024-01-01', 1, 0.25) AS weight
    FROM report_days LEFT JOIN ride_days USING (day, city_id)
)
SELECT d.day, d.city_id, d.cost, sum(pow(0.75, d.day - p.day) * p.weight * p.cost) AS smoothed
FROM daily d JOIN daily p ON p.city_id = d.city_id AND p.day <= d.day
GROUP BY d.day, d.city_id, d.cost
