-- Daily revenue for every day and city of the calendar.
WITH debts AS (
    SELECT day, city_id, sum(debit_cash) AS debt FROM debt_lines GROUP BY ALL
),
terms AS (
    SELECT day, city_id, coalesce(COLUMNS('^(rides|cost|bonus|sales|price|debt)$'), 0)
    FROM report_days LEFT JOIN earning_days USING (day, city_id) LEFT JOIN debts USING (day, city_id)
)
SELECT day, city_id,
       cost - debt - sales + price AS revenue,
       cost - debt - sales + price - bonus AS revenue_less_bonus,
       sales AS subscription_revenue,
       cost - debt - bonus + sales - price AS revenue_with_subscriptions,
       (cost - bonus + sales - price) / nullif(rides, 0) AS revenue_per_ride
FROM terms
