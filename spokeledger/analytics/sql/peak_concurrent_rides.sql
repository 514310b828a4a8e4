-- Rides are cut at midnights; the peak is the highest running count of starts less ends.
WITH pieces AS (
    SELECT d.day, d.city_id, greatest(start_time, CAST(epoch(d.day) AS BIGINT)) AS opens,
           start_time + duration AS closes
    FROM report_days d JOIN city_rides r
      ON r.city_id = d.city_id AND start_time < epoch(d.day + 1) AND start_time + duration > epoch(d.day)
    WHERE duration > 0
),
steps AS (
    SELECT day, city_id, unnest([opens, closes]) AS moment, unnest([1, -1]) AS step FROM pieces
),
levels AS (
    SELECT *, CAST(sum(step) OVER (PARTITION BY day, city_id ORDER BY moment) AS BIGINT) AS under_way
    FROM steps
)
SELECT day, city_id, coalesce(max(under_way), 0) AS peak_rides,
       first(moment ORDER BY under_way DESC, moment) AS peak_time
FROM report_days LEFT JOIN levels USING (day, city_id) GROUP BY day, city_id
