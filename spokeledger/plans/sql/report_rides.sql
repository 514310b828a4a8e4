-- Rides, bonuses and ride time for every day and city of the calendar.
SELECT day, city_id, coalesce(r.rides, 0) AS rides, coalesce(r.bonus, 0) AS bonus,
       coalesce(r.ride_minutes, 0) AS ride_minutes,
       coalesce(r.ride_minutes, 0) / nullif(r.rides, 0) AS minutes_per_ride
FROM report_days LEFT JOIN ride_days r USING (day, city_id)
