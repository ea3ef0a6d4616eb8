-- The monthly dashboard, joined from all four dimensions.
-- uses: fact_transactions, dim_date, dim_merchant, dim_user, dim_channel
SELECT *,
    ((20000 * reversal_count + transaction_count) // (2 * transaction_count)) / 10000
        AS reversal_rate
FROM (
    SELECT "year", "month", dim_merchant.country, segment, channel_description, currency,
        sum(transaction_count)::BIGINT AS transaction_count,
        sum(reversal_count)::BIGINT AS reversal_count,
        sum(total_amount) AS total_amount,
        count(DISTINCT user_id) AS active_users,
        count(DISTINCT merchant_id) AS active_merchants
    FROM fact_transactions
    JOIN dim_date USING (date_id)
    JOIN dim_channel USING (channel)
    LEFT JOIN dim_merchant USING (merchant_id)
    LEFT JOIN dim_user USING (user_id)
    GROUP BY ALL
)
