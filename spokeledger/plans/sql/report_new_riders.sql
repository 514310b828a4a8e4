-- Sign-ups and first-day conversion. Ratios are rounded half up in whole numbers.
SELECT day, city_id, coalesce(s.new_riders, 0) AS new_riders,
       coalesce(s.riders_to_date, 0) AS riders_to_date,
       coalesce(f.first_day_riders, 0) AS first_day_riders,
       coalesce(f.first_day_rides, 0) AS first_day_rides,
       CAST((100000 * f.first_day_riders // s.new_riders + 5) // 10 * 0.01 AS DECIMAL(18, 2))
           AS conversion_pct,
       CAST((1000 * f.first_day_rides // f.first_day_riders + 5) // 10 * 0.01 AS DECIMAL(18, 2))
           AS rides_per_first_day_rider
FROM report_days
LEFT JOIN signup_days s USING (day, city_id)
LEFT JOIN first_days f USING (day, city_id)
