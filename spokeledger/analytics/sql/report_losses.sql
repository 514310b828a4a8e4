-- All fares, debts and gateway payments by the first reason that keeps them out of the report.
WITH facts AS (
    SELECT 'fare' AS fact, day, city_id, ride_amount AS money FROM city_rides
    UNION ALL SELECT 'debt', day, city_id, debit_cash FROM debt_lines
    UNION ALL SELECT 'gateway_success', day, city_id, account_pay_amount FROM gateway_trades WHERE status = 1
)
SELECT fact,
       CASE WHEN city_id IS NULL THEN 'no_city'
            WHEN city_id NOT IN (SELECT city_id FROM report_cities) THEN 'unlisted_city'
            WHEN day IS NULL THEN 'undated'
            WHEN day < DATE '2024-01-01' THEN 'before_calendar'
            WHEN day > DATE '2024-03-31' THEN 'after_calendar'
            ELSE 'reported' END AS outcome,
       count(*) AS row_count, coalesce(sum(money), 0) AS amount
FROM facts GROUP BY 1, 2
