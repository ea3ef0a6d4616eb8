-- Approved transactions that raised no alert, though a profile in force that day called for one.
-- uses: silver_transactions, silver_merchants, merchant_profile_history, stream_watchlist_alerts
SELECT merchant_id, transaction_date, currency,
    count(*) AS transaction_count,
    sum(amount)::DECIMAL(29, 2) AS total_amount,
    alert_reason, listed_at,
    merchant_id IN (SELECT merchant_id FROM silver_merchants) AS known_to_silver
FROM (
    SELECT t.*, h.valid_from AS listed_at,
        CASE h.status
            WHEN 'suspendido' THEN 'merchant_suspended'
            WHEN 'inactivo' THEN 'merchant_inactive'
            ELSE 'merchant_high_risk'
        END AS alert_reason
    FROM silver_transactions t
    JOIN merchant_profile_history h ON h.merchant_id = t.merchant_id
    WHERE t.status = 'aprobado'
        AND t.transaction_date >= h.valid_from::DATE
        AND (h.valid_to IS NULL OR t.transaction_date < h.valid_to)
        AND (h.status <> 'activo' OR h.risk_level = 'alto')
        AND t.transaction_id NOT IN (SELECT transaction_id FROM stream_watchlist_alerts)
    QUALIFY h.version_no = max(h.version_no) OVER (PARTITION BY t.transaction_id)
)
GROUP BY merchant_id, transaction_date, currency, alert_reason, listed_at
