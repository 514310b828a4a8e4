-- Terms that the SQL definitions of the named queries have in common.
WITH
report_cities AS (
    SELECT city_id FROM cities UNION SELECT 0
),
city_labels AS (
    SELECT city_id, name AS city_name FROM cities UNION SELECT 0, 'Unknown'
),
report_days AS (
    SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY)) AS DATE) AS day,
           city_id
    FROM report_cities
),
located_rides AS (
    SELECT r.*, v.city_id, CAST(make_timestamp(r.start_time * 1000000) AS DATE) AS day
    FROM rides r LEFT JOIN vehicles v USING (vehicle_id)
),
city_rides AS (
    SELECT * FROM located_rides WHERE ride_status <> 5
),
ride_days AS (
    SELECT day, city_id, count(ride_amount) AS rides, sum(ride_amount) AS cost,
           sum(discount) AS bonus, sum(duration) / 60 AS ride_minutes,
           CAST(sum(count(ride_amount)) OVER (PARTITION BY day) AS BIGINT) AS day_rides
    FROM city_rides GROUP BY day, city_id
),
subscription_sales AS (
    SELECT CAST(trade_time AS DATE) AS day, sum(amount) AS day_total
    FROM trades WHERE trade_type = 6 AND status = 1 GROUP BY 1
),
subscription_prices AS (
    SELECT CAST(start_time AS DATE) AS day, count(*) AS starts, sum(price) AS day_total
    FROM subscription_starts LEFT JOIN subscription_plans USING (plan_id) GROUP BY 1
),
earning_days AS (
    SELECT r.day, r.city_id, r.rides, coalesce(r.cost, 0) AS cost, coalesce(r.bonus, 0) AS bonus,
           coalesce(r.rides / nullif(r.day_rides, 0) * s.day_total, 0) AS sales,
           coalesce(r.rides / nullif(r.day_rides, 0) * p.day_total, 0) AS price
    FROM ride_days r
    LEFT JOIN subscription_sales s ON s.day = r.day
    LEFT JOIN subscription_prices p ON p.day = r.day
),
gateway_trades AS (
    SELECT *, CAST(trade_time AS DATE) AS day, if(way = 26, 'A', 'B') AS gateway,
           coalesce(if(status = 1, account_pay_amount, -account_pay_amount), 0) AS signed_amount
    FROM trades
    WHERE (way = 6 AND status IN (1, 4))
       OR (way = 26 AND status = 4)
       OR (way = 26 AND status = 1 AND trade_type IN (1, 2, 6, 7))
),
debt_lines AS (
    SELECT r.ride_id, r.rider_id, r.city_id, CAST(d.created AS DATE) AS day, d.debit_cash
    FROM located_rides r JOIN payment_details d USING (ride_id, rider_id)
    WHERE r.ride_status = 2
),
signups AS (
    SELECT rider_id, city_id, register_date, CAST(register_date AS DATE) AS day FROM riders
),
signup_days AS (
    SELECT day, city_id, count(*) AS new_riders,
           CAST(sum(count(*)) OVER (PARTITION BY city_id ORDER BY day NULLS FIRST) AS BIGINT) AS riders_to_date
    FROM signups GROUP BY day, city_id
),
first_days AS (
    SELECT s.day, s.city_id, count(DISTINCT s.rider_id) AS first_day_riders,
           count(r.ride_amount) AS first_day_rides
    FROM signups s JOIN city_rides r ON r.rider_id = s.rider_id AND r.day = s.day
    GROUP BY s.day, s.city_id
),
active_fleets AS (
    SELECT DATE '2024-03-31' AS day, city_id, count(*) AS active_vehicles
    FROM vehicles
    WHERE error_status IN (0, 7)
      AND heart_time >= epoch(DATE '2024-03-31') AND heart_time < epoch(DATE '2024-04-01')
      AND gps_time < epoch(TIMESTAMP '2024-03-31 23:30:00') + 900
    GROUP BY city_id HAVING count(*) > 10
)
