-- Approved transactions at suspended, inactive or high-risk merchants.
-- uses: silver_transactions, silver_merchants
SELECT transaction_id, transaction_date, user_id, merchant_id, merchant_name, amount, currency,
    CASE
        WHEN m.status = 'suspendido' THEN 'merchant_suspended'
        WHEN m.status = 'inactivo' THEN 'merchant_inactive'
        WHEN m.risk_level = 'alto' THEN 'merchant_high_risk'
    END AS alert_reason
FROM silver_transactions t
JOIN silver_merchants m USING (merchant_id)
WHERE t.status = 'aprobado' AND alert_reason IS NOT NULL
