-- Every ride in the four hour-long windows that hold its start.
WITH windowed AS (
    SELECT (CAST(floor(start_time / 900) AS BIGINT) - unnest([0, 1, 2, 3])) * 900 AS window_start,
           city_id, ride_amount
    FROM city_rides WHERE start_time IS NOT NULL AND ride_amount IS NOT NULL
)
SELECT window_start, city_id, count(*) AS rides, sum(ride_amount) AS cost
FROM windowed GROUP BY window_start, city_id
