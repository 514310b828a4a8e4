-- Every ride that counts, with what is looked up for it.
SELECT ride_id, r.day, strftime(make_timestamp(r.start_time * 1000000), '%Y-%m-%d %H:%M:%S') AS started,
       r.city_id, if(c.city_id IS NULL AND r.city_id = 0, 'Unknown', c.name) AS city_name,
       s.city_id AS rider_city_id,
       CAST(ride_amount AS DECIMAL(38, 2)) - coalesce(discount, 0) AS cash_amount,
       duration / 60 AS minutes, coalesce(r.day = s.day, false) AS first_day
FROM city_rides r
LEFT JOIN cities c ON c.city_id = r.city_id
LEFT JOIN signups s ON s.rider_id = r.rider_id
