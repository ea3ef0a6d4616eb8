-- Approved payments net of reversals, daily and running.
-- uses: silver_transactions
SELECT *,
    (paid_amount - reversed_amount)::DECIMAL(29, 2) AS net_amount,
    sum(paid_amount - reversed_amount)
        OVER (PARTITION BY merchant_id, currency ORDER BY transaction_date) AS running_net_amount
FROM (
    SELECT merchant_id, currency, transaction_date,
        coalesce(sum(amount) FILTER (transaction_type = 'pago'), 0)::DECIMAL(29, 2)
            AS paid_amount,
        coalesce(sum(amount) FILTER (transaction_type = 'reversa'), 0)::DECIMAL(29, 2)
            AS reversed_amount,
        coalesce(sum(amount) FILTER (transaction_type = 'retiro'), 0)::DECIMAL(29, 2)
            AS withdrawn_amount
    FROM silver_transactions
    WHERE status = 'aprobado'
    GROUP BY ALL
)
