-- Rides, fares and distinct riders per month and city, with all subtotals.
WITH dated AS (
    SELECT *, CAST(date_trunc('month', day) AS DATE) AS month FROM city_rides WHERE day IS NOT NULL
)
SELECT ['month_city', 'month', 'city', 'total'][grouping(month, city_id) + 1] AS level, month, city_id,
       count(ride_amount) AS rides, coalesce(sum(ride_amount), 0) AS cost,
       coalesce(sum(discount), 0) AS bonus, count(DISTINCT rider_id) AS riders,
       avg(ride_amount) AS cost_per_ride
FROM dated GROUP BY CUBE (month, city_id) HAVING count(*) > 0
