-- Riders who rode on their sign-up day, and those rides.
SELECT day, city_id, first_day_riders, first_day_rides FROM first_days
