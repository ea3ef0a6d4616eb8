-- Runs of two or more flagged days.
-- uses: gold_merchant_anomalies
SELECT merchant_id,
    min(transaction_date) AS start_date,
    max(transaction_date) AS end_date,
    (end_date - start_date + 1)::INT AS streak_days,
    count(*) AS anomaly_rows,
    sum(transaction_count)::BIGINT AS transaction_count,
    max(risk_score) AS max_risk_score
FROM (
    SELECT *, dense_rank() OVER (PARTITION BY merchant_id ORDER BY transaction_date)::INT AS day_no
    FROM gold_merchant_anomalies
)
GROUP BY merchant_id, transaction_date - day_no
HAVING streak_days > 1
