-- Sign-ups whose first ride came within 0, 1, 7 and 30 days, as far as that is known yet.
WITH lags AS (
    SELECT s.day, s.city_id, min(r.day - s.day) AS days
    FROM signups s LEFT JOIN city_rides r ON r.rider_id = s.rider_id AND r.day >= s.day
    WHERE s.day IS NOT NULL GROUP BY s.rider_id, s.day, s.city_id
)
SELECT day, city_id, count(*) AS new_riders,
       if(day > DATE '2024-03-31', NULL, count(*) FILTER (days = 0)) AS by_day_0,
       if(day + 1 > DATE '2024-03-31', NULL, count(*) FILTER (days <= 1)) AS by_day_1,
       if(day + 7 > DATE '2024-03-31', NULL, count(*) FILTER (days <= 7)) AS by_day_7,
       if(day + 30 > DATE '2024-03-31', NULL, count(*) FILTER (days <= 30)) AS by_day_30
FROM lags GROUP BY day, city_id
