-- Each debtor's debt against their repayments, net of refunds and with each trade counted once.
WITH owed AS (
    SELECT rider_id, sum(debit_cash) AS debt FROM debt_lines GROUP BY rider_id
),
repayments AS (
    SELECT rider_id, sum(if(status = 1, amount, -amount)) AS net,
           CAST(max(trade_time) FILTER (status = 1) AS DATE) AS last_repaid_day
    FROM (SELECT DISTINCT * FROM trades WHERE trade_type = 7 AND status IN (1, 4)) GROUP BY rider_id
)
SELECT rider_id, debt, coalesce(net, 0) AS repaid, last_repaid_day, debt - repaid AS balance
FROM owed LEFT JOIN repayments USING (rider_id) WHERE debt > 0
