-- Revenue to date. Ride terms show only on days with rides, debt only on days with settlement lines.
WITH earned AS (
    SELECT day, city_id, sum(cost - sales + price) OVER history AS gross,
           sum(cost - bonus + price) OVER history AS less_bonus
    FROM earning_days WINDOW history AS (PARTITION BY city_id ORDER BY day NULLS FIRST)
),
owed AS (
    SELECT day, city_id,
           sum(sum(debit_cash)) OVER (PARTITION BY city_id ORDER BY day NULLS FIRST) AS debt
    FROM debt_lines GROUP BY day, city_id
)
SELECT day, city_id,
       coalesce(gross, 0) - coalesce(debt, 0) AS revenue_to_date,
       coalesce(less_bonus, 0) - coalesce(debt, 0) AS revenue_less_bonus_to_date
FROM report_days LEFT JOIN earned USING (day, city_id) LEFT JOIN owed USING (day, city_id)
