-- List prices of started subscriptions spread by each city's share of rides.
SELECT day, city_id, day_total, rides / nullif(day_rides, 0) * day_total AS allocated,
       sum(allocated) OVER (PARTITION BY city_id ORDER BY day NULLS FIRST) AS allocated_to_date
FROM ride_days LEFT JOIN subscription_prices USING (day)
