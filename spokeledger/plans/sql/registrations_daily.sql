-- Sign-ups per day and home city, with the running number of riders.
SELECT day, city_id, new_riders, riders_to_date FROM signup_days
