-- Each merchant's reversal rate over seven days.
-- uses: silver_transactions
SELECT DISTINCT merchant_id, transaction_date,
    count(*) OVER (PARTITION BY merchant_id, transaction_date) AS transaction_count,
    count(*) OVER seven_days AS transactions_7d,
    count(*) FILTER (transaction_type = 'reversa') OVER seven_days AS reversals_7d,
    ((20000 * reversals_7d + transactions_7d) // (2 * transactions_7d)) / 10000
        AS reversal_rate_7d,
    reversal_rate_7d >= 0.3 AS is_high
FROM silver_transactions
WINDOW seven_days AS (
    PARTITION BY merchant_id ORDER BY transaction_date
    RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW
)
