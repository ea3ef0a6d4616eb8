-- The trusted transactions.
-- uses: accepted_transactions
SELECT transaction_id, user_id, merchant_id, channel, transaction_type, amount, currency,
    transaction_date, status, reference_id,
    _source_name, _source_file, _record_hash
FROM accepted_transactions
