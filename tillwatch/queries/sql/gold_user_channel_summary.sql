-- Behaviour and risk per user and channel.
-- uses: grouped_transactions, silver_users
SELECT user_id, silver_users.country, segment, channel,
    transaction_count, payment_count, reversal_count, withdrawal_count, approved_count,
    rejected_count, total_amount, avg_amount, first_transaction_date, last_transaction_date,
    reversal_rate, rejected_rate,
    ((6 * reversal_points + 4 * rejected_points + 5) // 10) / 10000 AS user_risk_score,
    CASE WHEN user_risk_score >= 0.7 THEN 'alto' WHEN user_risk_score >= 0.4 THEN 'medio'
        ELSE 'bajo'
    END AS calculated_user_risk_level
FROM grouped_transactions
LEFT JOIN silver_users USING (user_id)
WHERE grain = 'user'
