-- The whole report with stray facts booked to city 0, running totals carried over quiet days, and
-- only vehicles with a fresh position counted as active.
-- uses fresh_vehicles
WITH facts AS (
    SELECT * FROM earning_days
    UNION ALL BY NAME
    SELECT day, city_id, ride_minutes FROM ride_days
    UNION ALL BY NAME
    SELECT day, city_id, debit_cash AS debt FROM debt_lines
    UNION ALL BY NAME
    SELECT day, city_id, if(gateway = 'A', signed_amount, 0) AS net_a,
           if(gateway = 'B', signed_amount, 0) AS net_b
    FROM gateway_trades
    UNION ALL BY NAME
    SELECT day, city_id, new_riders FROM signup_days
    UNION ALL BY NAME
    SELECT * FROM first_days
    UNION ALL BY NAME
    SELECT DATE '2024-03-31' AS day, city_id, 1 AS fleet FROM fresh_vehicles
    UNION ALL BY NAME
    SELECT * FROM report_days
),
booked AS (
    SELECT day, if(city_id IN (SELECT city_id FROM cities), city_id, 0) AS city_id,
           coalesce(sum(COLUMNS(* EXCLUDE (day, city_id))), 0)
    FROM facts GROUP BY 1, 2
),
accumulated AS (
    SELECT *, cost - bonus + sales - price AS earnings, if(fleet > 10, fleet, NULL) AS active,
           sum(cost - debt - sales + price) OVER history AS revenue_to_date,
           sum(cost - debt - bonus + price) OVER history AS revenue_less_bonus_to_date,
           sum(net_a) OVER history AS a_to_date, sum(net_b) OVER history AS b_to_date,
           sum(new_riders) OVER history AS riders_to_date
    FROM booked WINDOW history AS (PARTITION BY city_id ORDER BY day NULLS FIRST)
)
SELECT '2024-03-31 23:30:00' AS run_time, day, city_id, city_name, CAST(rides AS BIGINT) AS rides,
       rides / active AS rides_per_vehicle, earnings / active AS revenue_per_vehicle,
       earnings / nullif(rides, 0) AS revenue_per_ride, bonus,
       cost - debt - sales + price AS revenue,
       cost - debt - sales + price - bonus AS revenue_less_bonus, sales AS subscription_revenue,
       earnings - debt AS revenue_with_subscriptions, revenue_to_date, revenue_less_bonus_to_date,
       net_a AS gateway_a_net, a_to_date AS gateway_a_to_date, net_b AS gateway_b_net,
       b_to_date AS gateway_b_to_date, a_to_date + b_to_date AS gateways_to_date,
       CAST(coalesce(active, 0) AS BIGINT) AS active_vehicles,
       CAST(new_riders AS BIGINT) AS new_riders, CAST(riders_to_date AS BIGINT) AS riders_to_date,
       ride_minutes, ride_minutes / nullif(rides, 0) AS minutes_per_ride,
       CAST(first_day_riders AS BIGINT) AS first_day_riders,
       CAST(first_day_rides AS BIGINT) AS first_day_rides,
       CAST((100000 * nullif(first_day_riders, 0) // nullif(new_riders, 0) + 5) // 10 * 0.01
            AS DECIMAL(18, 2)) AS conversion_pct,
       CAST((1000 * first_day_rides // nullif(first_day_riders, 0) + 5) // 10 * 0.01
            AS DECIMAL(18, 2)) AS rides_per_first_day_rider
FROM accumulated JOIN report_days USING (day, city_id) JOIN city_labels USING (city_id)
