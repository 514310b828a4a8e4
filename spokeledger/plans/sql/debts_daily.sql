-- Debt per settlement day and vehicle city. Debt rides without a line fall on the null day.
WITH days AS (
    SELECT CAST(d.created AS DATE) AS day, r.city_id, sum(d.debit_cash) AS debt
    FROM located_rides r LEFT JOIN payment_details d USING (ride_id, rider_id)
    WHERE r.ride_status = 2 GROUP BY 1, 2
)
SELECT *, sum(debt) OVER (PARTITION BY city_id ORDER BY day NULLS FIRST) AS debt_to_date FROM days
