-- Silver's pending transactions, each with the first valid copy that has another status.
-- uses: accepted_transactions
SELECT p.transaction_id, p.merchant_id, p.currency, p.amount,
    p.landed_at AS pending_since,
    coalesce(d.status, 'pendiente') AS outcome,
    d.landed_at AS settled_at,
    (epoch_us(d.landed_at) - epoch_us(p.landed_at)) // 1000000 AS seconds_pending
FROM accepted_transactions p
LEFT JOIN checked_transactions d
    ON d.transaction_id = p.transaction_id AND d.rejection_reason IS NULL
    AND d.status <> 'pendiente'
WHERE p.status = 'pendiente'
QUALIFY row_number() OVER (PARTITION BY p.transaction_id ORDER BY d.arrival_no) = 1
