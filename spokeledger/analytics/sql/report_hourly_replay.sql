-- For the end of every hour, the day's rides that had been recorded by then.
WITH runs AS (
    SELECT day, CAST(unnest(range(24)) AS INTEGER) AS hour, city_id FROM report_days
),
seen AS (
    SELECT h.day, h.hour, h.city_id, count(ride_amount) AS rides, coalesce(sum(discount), 0) AS bonus
    FROM runs h
    LEFT JOIN city_rides r
      ON r.day = h.day AND r.city_id = h.city_id AND r.recorded_at < h.day + to_hours(h.hour + 1)
    GROUP BY h.day, h.hour, h.city_id
)
SELECT *, rides - lag(rides, 1, 0) OVER (PARTITION BY day, city_id ORDER BY hour) AS rides_added
FROM seen
