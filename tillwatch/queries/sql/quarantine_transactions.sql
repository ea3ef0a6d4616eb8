-- The rejected transactions.
-- uses: transactions_as_json
SELECT 'transactions' AS source_name, source_file, record_no, rejection_reason,
    landed_at AS processing_timestamp, raw_record
FROM transactions_as_json
WHERE rejection_reason IS NOT NULL
