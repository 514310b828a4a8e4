-- Daily volumes with the facts of null and unlisted cities booked to city 0.
WITH facts AS (
    SELECT day, city_id, ride_amount FROM city_rides
    UNION ALL BY NAME
    SELECT CAST(trade_time AS DATE) AS day, city_id, amount
    FROM trades WHERE trade_type = 6 AND status = 1
    UNION ALL BY NAME
    SELECT day, city_id, rider_id FROM signups
),
booked AS (
    SELECT * REPLACE (if(city_id IN (SELECT city_id FROM cities), city_id, 0) AS city_id) FROM facts
)
SELECT day, city_id, count(ride_amount) AS rides, coalesce(sum(ride_amount), 0) AS cost,
       coalesce(sum(amount), 0) AS subscription_paid, count(rider_id) AS new_riders
FROM report_days LEFT JOIN booked USING (day, city_id)
GROUP BY day, city_id
