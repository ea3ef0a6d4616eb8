-- The daily reversal rate per merchant country, channel and currency.
-- uses: fact_transactions, dim_merchant
SELECT *,
    ((20000 * reversal_count + transaction_count) // (2 * transaction_count)) / 10000
        AS reversal_rate
FROM (
    SELECT date_id, country, channel, currency,
        sum(transaction_count)::BIGINT AS transaction_count,
        sum(reversal_count)::BIGINT AS reversal_count,
        sum(total_amount) AS total_amount
    FROM fact_transactions
    LEFT JOIN dim_merchant USING (merchant_id)
    GROUP BY ALL
)
