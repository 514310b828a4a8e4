-- Each day's rides against the median and median deviation of the eight same weekdays before.
WITH earlier AS (
    SELECT day, city_id, day - 7 * CAST(unnest(range(1, 9)) AS INTEGER) AS past_day FROM report_days
),
usual AS (
    SELECT e.day, e.city_id, median(CAST(coalesce(r.rides, 0) AS DOUBLE)) AS expected,
           mad(CAST(coalesce(r.rides, 0) AS DOUBLE)) AS spread
    FROM earlier e LEFT JOIN ride_days r ON r.city_id = e.city_id AND r.day = e.past_day
    GROUP BY e.day, e.city_id
),
compared AS (
    SELECT day, city_id, coalesce(r.rides, 0) AS rides, expected, spread
    FROM usual LEFT JOIN ride_days r USING (day, city_id)
)
SELECT *, CASE WHEN abs(rides - expected) <= 5 * greatest(spread, 1) THEN 'normal'
               WHEN rides < expected THEN 'low' ELSE 'high' END AS flag
FROM compared
