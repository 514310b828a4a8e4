-- Distinct riders in the 1, 7 and 30 days that end with each day.
WITH visits AS (
    SELECT DISTINCT day, city_id, rider_id FROM city_rides
)
SELECT d.day, d.city_id, count(DISTINCT rider_id) FILTER (v.day = d.day) AS riders_1d,
       count(DISTINCT rider_id) FILTER (v.day > d.day - 7) AS riders_7d,
       count(DISTINCT rider_id) AS riders_30d, riders_1d / nullif(riders_30d, 0) AS stickiness
FROM report_days d LEFT JOIN visits v ON v.city_id = d.city_id AND v.day BETWEEN d.day - 29 AND d.day
GROUP BY d.day, d.city_id
