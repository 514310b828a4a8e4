-- Rows and money of the source tables per day.
WITH source_rows AS (
    SELECT 'rides' AS table_name, make_timestamp(start_time * 1000000) AS moment, ride_amount AS money
    FROM rides
    UNION ALL SELECT 'vehicles', make_timestamp(heart_time * 1000000), NULL FROM vehicles
    UNION ALL SELECT 'riders', register_date, NULL FROM riders
    UNION ALL SELECT 'trades', trade_time, amount FROM trades
    UNION ALL SELECT 'payment_details', created, debit_cash FROM payment_details
    UNION ALL SELECT 'subscription_starts', start_time, NULL FROM subscription_starts
    UNION ALL SELECT 'subscription_plans', NULL, price FROM subscription_plans
    UNION ALL SELECT 'cities', NULL, NULL FROM cities
)
SELECT table_name, CAST(moment AS DATE) AS day, count(*) AS row_count, sum(money) AS money_total
FROM source_rows GROUP BY 1, 2
