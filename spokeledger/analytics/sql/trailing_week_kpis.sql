-- The seven days that end with each day, and the seven before those.
WITH weeks AS (
    SELECT d.day, d.city_id,
           CAST(coalesce(sum(r.rides) FILTER (d.day - r.day < 7), 0) AS BIGINT) AS rides_7d,
           coalesce(sum(r.cost) FILTER (d.day - r.day < 7), 0) AS cost_7d,
           CAST(coalesce(sum(r.rides) FILTER (d.day - r.day >= 7), 0) AS BIGINT) AS rides_prior_7d
    FROM report_days d
    LEFT JOIN ride_days r ON r.city_id = d.city_id AND r.day BETWEEN d.day - 13 AND d.day
    GROUP BY d.day, d.city_id
)
SELECT *, CAST(cost_7d AS DOUBLE) / nullif(rides_7d, 0) AS cost_per_ride_7d,
       (rides_7d - rides_prior_7d) / nullif(rides_prior_7d, 0) AS growth
FROM weeks
