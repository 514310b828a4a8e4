-- Riders with positive debt, by the age of their settlement lines on the run day.
WITH aged AS (
    SELECT ride_id, rider_id, DATE '2024-03-31' - day AS age, coalesce(debit_cash, 0) AS debit
    FROM debt_lines
)
SELECT rider_id, city_id, count(DISTINCT ride_id) AS debt_rides, sum(debit) AS total_debt,
       sum(if(age <= 30, debit, 0)) AS debt_0_30, sum(if(age > 30 AND age <= 90, debit, 0)) AS debt_31_90,
       sum(if(age > 90, debit, 0)) AS debt_over_90, sum(if(age IS NULL, debit, 0)) AS debt_undated
FROM aged LEFT JOIN riders USING (rider_id)
GROUP BY rider_id, city_id HAVING sum(debit) > 0
