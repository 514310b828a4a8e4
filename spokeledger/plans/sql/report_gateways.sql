-- Net gateway takings. A flow's running total counts only on days when that flow has a trade.
WITH flows AS (
    SELECT day, city_id, gateway, sum(signed_amount) AS net,
           sum(sum(signed_amount))
               OVER (PARTITION BY city_id, gateway, status ORDER BY day NULLS FIRST) AS to_date
    FROM gateway_trades GROUP BY day, city_id, gateway, status
)
SELECT day, city_id,
       coalesce(sum(net) FILTER (gateway = 'A'), 0) AS gateway_a_net,
       coalesce(sum(to_date) FILTER (gateway = 'A'), 0) AS gateway_a_to_date,
       coalesce(sum(net) FILTER (gateway = 'B'), 0) AS gateway_b_net,
       coalesce(sum(to_date) FILTER (gateway = 'B'), 0) AS gateway_b_to_date,
       coalesce(sum(to_date), 0) AS gateways_to_date
FROM report_days LEFT JOIN flows USING (day, city_id)
GROUP BY day, city_id
