-- Each rider's rides in order, with the spend so far.
SELECT ride_id, rider_id, row_number() OVER history AS ride_number,
       sum(coalesce(CAST(ride_amount AS DECIMAL(38, 2)), 0) - coalesce(discount, 0)) OVER history
           AS spend_to_date,
       start_time - lag(start_time) OVER history AS seconds_since_previous
FROM rides WHERE ride_status <> 5 AND rider_id IS NOT NULL AND start_time IS NOT NULL
WINDOW history AS (PARTITION BY rider_id ORDER BY start_time, ride_id)
