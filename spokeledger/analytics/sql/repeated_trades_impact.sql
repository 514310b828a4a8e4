-- Net gateway takings over all rows, and over the first row of each trade.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY trade_id) AS copy FROM gateway_trades
)
SELECT day, city_id, way, count(*) AS row_count, count(DISTINCT trade_id) AS trade_count,
       sum(signed_amount) AS net_as_stored, sum(signed_amount) FILTER (copy = 1) AS net_once,
       coalesce(sum(signed_amount) FILTER (copy > 1), 0) AS overstated
FROM numbered GROUP BY day, city_id, way
