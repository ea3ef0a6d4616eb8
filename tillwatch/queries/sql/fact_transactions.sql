-- The fact table, whose score is rounded only once.
-- uses: grouped_transactions
SELECT transaction_date AS date_id, merchant_id, user_id, channel, currency,
    transaction_count, payment_count, reversal_count, withdrawal_count, approved_count,
    rejected_count, pending_count, total_amount, avg_amount, reversal_rate, rejected_rate,
    (
        (10000 * reversal_count + 6000 * rejected_count + transaction_count)
            // (2 * transaction_count)
        + CASE WHEN mean_millionths >= 1000000000 THEN 2000
            WHEN mean_millionths >= 500000000 THEN 1000 ELSE 0 END
    ) / 10000 AS risk_score
FROM grouped_transactions
WHERE grain = 'fact'
