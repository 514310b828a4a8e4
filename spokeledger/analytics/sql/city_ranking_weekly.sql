-- The ten best cities of each week by fares net of bonuses.
WITH weekly AS (
    SELECT CAST(date_trunc('week', day) AS DATE) AS week, city_id,
           coalesce(sum(cost), 0) - coalesce(sum(bonus), 0) AS net_cost
    FROM ride_days WHERE day IS NOT NULL AND city_id IS NOT NULL GROUP BY 1, 2
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY week ORDER BY net_cost DESC, city_id) AS INTEGER) AS place
    FROM weekly
)
SELECT this.*, before.place AS previous_place
FROM ranked this LEFT JOIN ranked before ON before.city_id = this.city_id AND before.week = this.week - 7
WHERE this.place <= 10
