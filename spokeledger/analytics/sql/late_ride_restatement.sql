-- Days and cities with rides that were recorded after the day had closed.
WITH marked AS (
    SELECT *, coalesce(CAST(recorded_at AS DATE) > day, false) AS late FROM city_rides
)
SELECT day, city_id, count(ride_amount) FILTER (NOT late) AS rides_at_close,
       coalesce(sum(ride_amount) FILTER (NOT late), 0) AS cost_at_close,
       count(ride_amount) AS rides_final, coalesce(sum(ride_amount), 0) AS cost_final,
       CAST(max(recorded_at) AS DATE) AS settled_day
FROM marked GROUP BY day, city_id HAVING bool_or(late)
