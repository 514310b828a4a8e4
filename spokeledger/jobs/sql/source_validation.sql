-- Every row's verdict on every check of its table, counted.
WITH verdicts AS (
    SELECT 'ride_undated' AS check_name, start_time IS NULL AS failed FROM rides
    UNION ALL SELECT 'ride_future', start_time > epoch(TIMESTAMP '2024-03-31 23:30:00') FROM rides
    UNION ALL SELECT 'ride_no_status', ride_status IS NULL FROM rides
    UNION ALL SELECT 'ride_negative', ride_amount < 0 OR discount < 0 OR duration < 0 FROM rides
    UNION ALL SELECT 'ride_unknown_vehicle',
        NOT EXISTS (FROM vehicles v WHERE v.vehicle_id = r.vehicle_id) FROM rides r
    UNION ALL SELECT 'ride_unknown_rider',
        NOT EXISTS (FROM riders u WHERE u.rider_id = r.rider_id) FROM rides r
    UNION ALL SELECT 'trade_undated', trade_time IS NULL FROM trades
    UNION ALL SELECT 'trade_repeated', row_number() OVER (PARTITION BY trade_id) > 1 FROM trades
    UNION ALL SELECT 'trade_unknown_city',
        NOT EXISTS (FROM report_cities c WHERE c.city_id = t.city_id) FROM trades t
    UNION ALL SELECT 'vehicle_unknown_city',
        NOT EXISTS (FROM report_cities c WHERE c.city_id = v.city_id) FROM vehicles v
    UNION ALL SELECT 'rider_unknown_city',
        NOT EXISTS (FROM report_cities c WHERE c.city_id = u.city_id) FROM riders u
    UNION ALL SELECT 'detail_unmatched',
        NOT EXISTS (FROM rides r WHERE r.ride_id = d.ride_id AND r.rider_id = d.rider_id)
        FROM payment_details d
    UNION ALL SELECT 'subscription_unpriced', price IS NULL
        FROM subscription_starts LEFT JOIN subscription_plans USING (plan_id)
),
checks AS (
    SELECT unnest([
        'ride_undated', 'ride_future', 'ride_no_status', 'ride_negative', 'ride_unknown_vehicle',
        'ride_unknown_rider', 'trade_undated', 'trade_repeated', 'trade_unknown_city',
        'vehicle_unknown_city', 'rider_unknown_city', 'detail_unmatched', 'subscription_unpriced'
    ]) AS check_name
)
SELECT c.check_name, count(v.check_name) AS checked_rows, count(*) FILTER (failed) AS failed_rows
FROM checks c LEFT JOIN verdicts v ON v.check_name = c.check_name GROUP BY c.check_name
