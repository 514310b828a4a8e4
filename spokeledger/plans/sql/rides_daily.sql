-- The ride rollup over all history, with running fares and bonuses.
SELECT day, city_id, rides, cost, bonus, ride_minutes,
       sum(cost) OVER history AS cost_to_date, sum(bonus) OVER history AS bonus_to_date
FROM ride_days WINDOW history AS (PARTITION BY city_id ORDER BY day NULLS FIRST)
