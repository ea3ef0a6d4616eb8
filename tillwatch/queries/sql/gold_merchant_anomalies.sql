-- The KPI rows that cross a threshold.
-- uses: gold_risk_kpis
SELECT * EXCLUDE (amount_risk_factor),
    true AS is_anomaly_candidate,
    CASE
        WHEN reversal_rate >= 0.3 THEN 'high_reversal_rate'
        WHEN risk_score >= 0.7 THEN 'high_risk_score'
        WHEN avg_amount >= 1000 AND rejected_rate >= 0.2 THEN 'high_amount_and_rejected_rate'
    END AS anomaly_reason
FROM gold_risk_kpis
WHERE anomaly_reason IS NOT NULL
