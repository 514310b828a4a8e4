-- Gateway takings over distinct dated trades.
SELECT gateway, day, city_id, sum(if(status = 1, signed_amount, 0)) AS paid,
       sum(if(status = 4, -signed_amount, 0)) AS refunded,
       sum(sum(signed_amount)) OVER (PARTITION BY gateway, city_id ORDER BY day) AS net_to_date
FROM (SELECT DISTINCT * FROM gateway_trades WHERE day IS NOT NULL)
GROUP BY gateway, day, city_id
