-- The transactions with their fields cleaned.
-- uses: checked_transactions
SELECT source_file, record_no,
    transaction_id, user_id, merchant_id, channel, transaction_type, amount, currency,
    transaction_date, status, reference_id
FROM checked_transactions
