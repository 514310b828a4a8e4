-- Everything that a city has booked through each day, undated facts included.
WITH facts AS (
    SELECT day, city_id, cost, bonus FROM ride_days
    UNION ALL BY NAME
    SELECT day, city_id, sum(debit_cash) AS debt FROM debt_lines GROUP BY ALL
    UNION ALL BY NAME
    SELECT day, city_id, sum(signed_amount) AS takings FROM gateway_trades GROUP BY ALL
    UNION ALL BY NAME
    SELECT day, city_id, new_riders FROM signup_days
)
SELECT d.day, d.city_id, coalesce(sum(cost), 0) AS cost_to_date,
       coalesce(sum(bonus), 0) AS bonus_to_date, coalesce(sum(debt), 0) AS debt_to_date,
       coalesce(sum(takings), 0) AS gateways_to_date,
       CAST(coalesce(sum(new_riders), 0) AS BIGINT) AS riders_to_date
FROM report_days d
LEFT JOIN facts f ON f.city_id = d.city_id AND coalesce(f.day, DATE '-infinity') <= d.day
GROUP BY d.day, d.city_id
