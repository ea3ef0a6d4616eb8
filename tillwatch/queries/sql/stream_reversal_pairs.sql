-- Reversals and the payments they name, landed within 720 hours of each other.
-- uses: accepted_transactions
SELECT r.transaction_id AS reversal_id, p.transaction_id AS payment_id, p.merchant_id, p.currency,
    r.amount AS reversal_amount, p.amount AS payment_amount,
    floor((epoch_us(r.landed_at) - epoch_us(p.landed_at)) / 1e6)::BIGINT AS landing_gap_seconds
FROM accepted_transactions r
JOIN accepted_transactions p ON p.transaction_id = r.reference_id
WHERE r.transaction_type = 'reversa' AND p.transaction_type = 'pago'
    AND r.landed_at BETWEEN p.landed_at - INTERVAL 720 HOURS AND p.landed_at + INTERVAL 720 HOURS
