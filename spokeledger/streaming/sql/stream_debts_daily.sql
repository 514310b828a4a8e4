-- Dated settlement lines of debt rides.
SELECT day, city_id, count(*) AS detail_rows, sum(debit_cash) AS debt
FROM debt_lines WHERE day IS NOT NULL GROUP BY day, city_id
