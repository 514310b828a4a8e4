-- Each debt ride with its own settlement lines, and the lines that name another rider.
WITH lines AS (
    SELECT r.ride_id, r.rider_id, r.city_id, d.ride_id AS line, d.debit_cash,
           CAST(d.created AS DATE) AS day, coalesce(d.rider_id = r.rider_id, false) AS own
    FROM located_rides r LEFT JOIN payment_details d ON d.ride_id = r.ride_id
    WHERE r.ride_status = 2
)
SELECT ride_id, rider_id, city_id, count(line) FILTER (own) AS detail_rows,
       sum(debit_cash) FILTER (own) AS debt, min(day) FILTER (own) AS first_day,
       max(day) FILTER (own) AS last_day, count(line) FILTER (NOT own) AS stray_rows
FROM lines GROUP BY ride_id, rider_id, city_id
