-- Each reversal beside the transaction it names.
-- uses: silver_transactions
SELECT r.transaction_id, r.reference_id, r.amount, o.amount AS original_amount,
    (r.transaction_date - o.transaction_date)::INT AS days_after,
    count(*) OVER (PARTITION BY r.reference_id) AS reversals_of_reference,
    CASE
        WHEN o.transaction_id IS NULL THEN 'not_found'
        WHEN o.transaction_type = 'reversa' THEN 'reverses_reversal'
        WHEN (o.user_id, o.merchant_id) <> (r.user_id, r.merchant_id) THEN 'party_mismatch'
        WHEN o.currency <> r.currency THEN 'currency_mismatch'
        WHEN o.status <> 'aprobado' THEN 'original_not_approved'
        WHEN days_after < 0 THEN 'before_original'
        WHEN r.amount > o.amount THEN 'excess'
        WHEN r.amount < o.amount THEN 'partial'
        ELSE 'full'
    END AS outcome
FROM silver_transactions r
LEFT JOIN silver_transactions o ON o.transaction_id = r.reference_id
WHERE r.transaction_type = 'reversa'
