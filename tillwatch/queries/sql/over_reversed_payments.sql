-- Payments of which more was given back than was paid.
-- uses: payments_with_refunds
SELECT transaction_id, merchant_id, user_id, currency, amount, reversal_count,
    reversed_amount::DECIMAL(29, 2) AS reversed_amount,
    (reversed_amount - amount)::DECIMAL(29, 2) AS excess_amount
FROM payments_with_refunds
WHERE reversed_amount > amount
