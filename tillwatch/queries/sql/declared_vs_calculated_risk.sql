-- Each merchant's days by their worst level, against its declared level.
-- uses: gold_risk_kpis, silver_merchants
SELECT merchant_id, risk_level AS declared_level,
    count(worst) AS active_days,
    count(*) FILTER (worst = 2) AS medium_days,
    count(*) FILTER (worst = 3) AS high_days,
    CASE WHEN risk_level IS NOT NULL
        THEN count(*) FILTER (worst > list_position(['bajo', 'medio', 'alto'], risk_level))
    END AS days_above_declared,
    ((20000 * days_above_declared + active_days) // nullif(2 * active_days, 0)) / 10000
        AS share_above_declared
FROM silver_merchants
LEFT JOIN (
    SELECT merchant_id,
        max(list_position(['bajo', 'medio', 'alto'], calculated_risk_level)) AS worst
    FROM gold_risk_kpis
    GROUP BY merchant_id, transaction_date
) USING (merchant_id)
GROUP BY merchant_id, risk_level
