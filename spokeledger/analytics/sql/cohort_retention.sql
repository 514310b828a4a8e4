-- Weekly sign-up cohorts in each later week with a ride.
WITH members AS (
    SELECT rider_id, CAST(date_trunc('week', day) AS DATE) AS cohort_week,
           count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM signups WHERE day IS NOT NULL
),
weeks AS (
    SELECT cohort_week, CAST((day - cohort_week) // 7 AS INTEGER) AS week_number, cohort_size,
           count(DISTINCT rider_id) AS active_riders, active_riders / cohort_size AS retention,
           coalesce(sum(ride_amount), 0) AS cost
    FROM members JOIN city_rides USING (rider_id) WHERE day >= cohort_week GROUP BY 1, 2, 3
)
SELECT *, CAST(sum(cost) OVER (PARTITION BY cohort_week ORDER BY week_number) AS DOUBLE) / cohort_size
              AS cost_per_rider_to_date
FROM weeks
