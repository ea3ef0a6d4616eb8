-- Equal payments of a user at a merchant on one day.
-- uses: payments_with_refunds
SELECT transaction_date, merchant_id, user_id, currency, amount,
    count(*) AS charge_count,
    min(transaction_id) AS least_transaction_id,
    greatest(sum(amount) - amount - sum(reversed_amount), 0)::DECIMAL(29, 2) AS unrefunded_amount
FROM payments_with_refunds
GROUP BY transaction_date, merchant_id, user_id, currency, amount
HAVING count(*) > 1
