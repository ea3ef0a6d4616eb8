-- What the checked records of all feeds have in common.
-- uses: checked_transactions, checked_merchants, checked_users
SELECT _source_name AS source_name, transaction_id AS record_id, source_file, record_no, landed_at,
    _record_hash, rejection_reason, arrival_no
FROM checked_transactions
UNION ALL
SELECT _source_name AS source_name, merchant_id AS record_id, source_file, record_no, landed_at,
    _record_hash, rejection_reason, arrival_no
FROM checked_merchants
UNION ALL
SELECT _source_name AS source_name, user_id AS record_id, source_file, record_no, landed_at,
    _record_hash, rejection_reason, arrival_no
FROM checked_users
