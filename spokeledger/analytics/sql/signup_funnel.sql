-- Riders who paid after signing up, rode after paying and subscribed after riding.
WITH payers AS (
    SELECT rider_id, min(trade_time) AS paid_at
    FROM signups JOIN trades USING (rider_id)
    WHERE status = 1 AND trade_time >= register_date GROUP BY rider_id
),
users AS (
    SELECT rider_id, make_timestamp(min(start_time) * 1000000) AS rode_at
    FROM payers JOIN city_rides USING (rider_id)
    WHERE make_timestamp(start_time * 1000000) >= paid_at GROUP BY rider_id
),
subscribers AS (
    SELECT rider_id, min(start_time) AS subscribed_at
    FROM users JOIN subscription_starts USING (rider_id) WHERE start_time >= rode_at GROUP BY rider_id
)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, city_id, count(*) AS registered,
       count(paid_at) AS paid, count(rode_at) AS rode, count(subscribed_at) AS subscribed
FROM signups
LEFT JOIN payers USING (rider_id) LEFT JOIN users USING (rider_id) LEFT JOIN subscribers USING (rider_id)
WHERE day IS NOT NULL GROUP BY 1, 2
