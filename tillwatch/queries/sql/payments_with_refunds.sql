-- Approved payments, with the approved reversals that name them in the same currency.
-- uses: accepted_transactions
SELECT p.transaction_id, p.transaction_date, p.merchant_id, p.user_id, p.channel, p.currency,
    p.amount, p.landed_at,
    count(r.transaction_id) AS reversal_count,
    coalesce(sum(r.amount), 0) AS reversed_amount,
    min(r.transaction_date - p.transaction_date) FILTER (r.transaction_date >= p.transaction_date)
        AS days_to_reversal
FROM accepted_transactions p
LEFT JOIN accepted_transactions r
    ON r.reference_id = p.transaction_id AND r.currency = p.currency
    AND r.transaction_type = 'reversa' AND r.status = 'aprobado'
WHERE p.transaction_type = 'pago' AND p.status = 'aprobado'
GROUP BY ALL
