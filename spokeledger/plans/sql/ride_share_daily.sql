-- Each city's share of the day's rides.
SELECT day, city_id, rides, day_rides, rides / nullif(day_rides, 0) AS share FROM ride_days
