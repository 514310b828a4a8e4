-- The ride rollup numbered from the newest day and the greatest city.
SELECT row_number() OVER (ORDER BY day DESC NULLS LAST, city_id DESC NULLS LAST) AS position,
       strftime(day, '%Y-%m-%d') AS day_text, city_id, rides, cost
FROM ride_days
