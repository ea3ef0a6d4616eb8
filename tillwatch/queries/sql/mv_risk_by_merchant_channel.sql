-- All-time risk per merchant and channel.
-- uses: fact_transactions, dim_merchant
SELECT merchant_id, merchant_name, category, country, channel,
    transaction_count, payment_count, reversal_count, withdrawal_count, approved_count,
    rejected_count, total_amount,
    ((((20000 * cents + facts) // (2 * facts) + 5000) // 10000)::DECIMAL(30, 0) * 0.01)
        ::DECIMAL(20, 2) AS avg_amount,
    ((20000 * reversal_count + transaction_count) // (2 * transaction_count)) / 10000
        AS reversal_rate,
    ((20000 * rejected_count + transaction_count) // (2 * transaction_count)) / 10000
        AS rejected_rate,
    ((2 * points + facts) // (2 * facts)) / 10000 AS avg_risk_score,
    CASE WHEN points >= 7000 * facts THEN 'alto' WHEN points >= 4000 * facts THEN 'medio'
        ELSE 'bajo'
    END AS calculated_risk_level
FROM (
    SELECT merchant_id, channel,
        sum(transaction_count)::BIGINT AS transaction_count,
        sum(payment_count)::BIGINT AS payment_count,
        sum(reversal_count)::BIGINT AS reversal_count,
        sum(withdrawal_count)::BIGINT AS withdrawal_count,
        sum(approved_count)::BIGINT AS approved_count,
        sum(rejected_count)::BIGINT AS rejected_count,
        sum(total_amount) AS total_amount,
        count(*) AS facts,
        sum((avg_amount * 100)::HUGEINT) AS cents,
        sum(round(risk_score * 10000)::BIGINT) AS points
    FROM fact_transactions
    GROUP BY merchant_id, channel
)
LEFT JOIN dim_merchant USING (merchant_id)
