-- The ten riskiest merchants per country and channel.
-- uses: mv_risk_by_merchant_channel
SELECT country, channel,
    row_number() OVER (
        PARTITION BY country, channel
        ORDER BY avg_risk_score DESC, transaction_count DESC, merchant_id
    )::INT AS risk_rank,
    merchant_id, merchant_name, transaction_count, reversal_rate, avg_risk_score
FROM mv_risk_by_merchant_channel
WHERE transaction_count >= 20
QUALIFY risk_rank <= 10
