-- Dated sign-ups with their first-day riders and rides.
SELECT s.day, s.city_id, new_riders, coalesce(first_day_riders, 0) AS first_day_riders,
       coalesce(first_day_rides, 0) AS first_day_rides
FROM signup_days s LEFT JOIN first_days f ON f.day = s.day AND f.city_id IS NOT DISTINCT FROM s.city_id
WHERE s.day IS NOT NULL
