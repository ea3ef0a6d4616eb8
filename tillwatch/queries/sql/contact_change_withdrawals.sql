-- Approved withdrawals at most seven days after the user's latest new e-mail or phone.
-- uses: silver_transactions, contact_changes
SELECT t.user_id, t.transaction_date, t.currency,
    count(*) AS transaction_count,
    sum(t.amount)::DECIMAL(29, 2) AS total_amount,
    c.changed_fields,
    (t.transaction_date - c.changed_on)::INT AS days_since_change
FROM silver_transactions t
ASOF JOIN contact_changes c ON c.user_id = t.user_id AND t.transaction_date >= c.changed_on
WHERE t.transaction_type = 'retiro' AND t.status = 'aprobado'
    AND t.transaction_date - c.changed_on <= 7
GROUP BY ALL
