-- The transactions behind each anomaly.
-- uses: gold_merchant_anomalies, gold_user_channel_summary
SELECT transaction_id, transaction_date, merchant_id, channel, currency, user_id, transaction_type,
    status, amount, anomaly_reason, risk_score, segment, user_risk_score,
    calculated_user_risk_level
FROM silver_transactions
JOIN gold_merchant_anomalies USING (transaction_date, merchant_id, channel, currency)
JOIN gold_user_channel_summary USING (user_id, channel)
