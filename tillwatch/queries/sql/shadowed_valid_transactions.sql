-- The first valid copy of each transaction whose first arrival was invalid.
-- uses: checked_transactions
SELECT transaction_id, user_id, merchant_id, channel, transaction_type, amount, currency,
    transaction_date, status, reference_id, source_file, record_no, blocking_reason,
    count(*) OVER (PARTITION BY transaction_id) AS valid_copies
FROM checked_transactions
JOIN (
    SELECT transaction_id, rejection_reason AS blocking_reason
    FROM checked_transactions
    WHERE arrival_no = 1 AND rejection_reason IS NOT NULL
) USING (transaction_id)
WHERE rejection_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrival_no) = 1
