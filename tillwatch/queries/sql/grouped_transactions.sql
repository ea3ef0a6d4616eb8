-- Silver transactions totalled at four grains. Means are in millionths and rates in basis points,
-- rounded half up by integer division.
-- uses: silver_transactions, silver_merchants
SELECT *,
    ((total_amount * 100)::HUGEINT * 20000 + transaction_count) // (2 * transaction_count)
        AS mean_millionths,
    (((mean_millionths + 5000) // 10000)::DECIMAL(30, 0) * 0.01)::DECIMAL(19, 2) AS avg_amount,
    (20000 * reversal_count + transaction_count) // (2 * transaction_count) AS reversal_points,
    (20000 * rejected_count + transaction_count) // (2 * transaction_count) AS rejected_points,
    reversal_points / 10000 AS reversal_rate,
    rejected_points / 10000 AS rejected_rate
FROM (
    SELECT CASE grouping(merchant_id, user_id)
            WHEN 0 THEN 'fact' WHEN 1 THEN 'merchant' WHEN 2 THEN 'user' ELSE 'category'
        END AS grain,
        transaction_date, merchant_id, user_id, merchant_name, country, category, channel, currency,
        count(*) AS transaction_count,
        count(*) FILTER (transaction_type = 'pago') AS payment_count,
        count(*) FILTER (transaction_type = 'reversa') AS reversal_count,
        count(*) FILTER (transaction_type = 'retiro') AS withdrawal_count,
        count(*) FILTER (status = 'aprobado') AS approved_count,
        count(*) FILTER (status = 'rechazado') AS rejected_count,
        count(*) FILTER (status = 'pendiente') AS pending_count,
        sum(amount)::DECIMAL(29, 2) AS total_amount,
        min(transaction_date) AS first_transaction_date,
        max(transaction_date) AS last_transaction_date
    FROM silver_transactions
    LEFT JOIN (SELECT * EXCLUDE (status) FROM silver_merchants) USING (merchant_id)
    GROUP BY GROUPING SETS (
        (transaction_date, merchant_id, user_id, channel, currency),
        (transaction_date, merchant_id, merchant_name, country, category, channel, currency),
        (user_id, channel),
        (transaction_date, country, category, channel, currency)
    )
)
