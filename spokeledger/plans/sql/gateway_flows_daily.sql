-- The four gateway flows with their running totals.
WITH flows AS (
    SELECT gateway, if(status = 1, 'success', 'refund') AS flow, day, city_id,
           sum(account_pay_amount) AS paid
    FROM gateway_trades GROUP BY ALL
)
SELECT gateway, flow, day, city_id,
       if(gateway = 'A' AND flow = 'refund', coalesce(paid, 0), paid) AS amount,
       sum(if(gateway = 'A' AND flow = 'success', paid, coalesce(paid, 0)))
           OVER (PARTITION BY gateway, flow, city_id ORDER BY day NULLS FIRST) AS amount_to_date
FROM flows
