-- Every checked record of the transactions with its non-null fields as a JSON object.
-- uses: checked_transactions
SELECT *,
    '{' || concat_ws(',',
        '"transaction_id":' || to_json(transaction_id),
        '"user_id":' || to_json(user_id),
        '"merchant_id":' || to_json(merchant_id),
        '"channel":' || to_json(channel),
        '"transaction_type":' || to_json(transaction_type),
        '"amount":' || amount,
        '"currency":' || to_json(currency),
        '"transaction_date":' || to_json(transaction_date),
        '"status":' || to_json(status),
        '"reference_id":' || to_json(reference_id),
        '"_source_name":' || to_json(_source_name),
        '"_source_file":' || to_json(_source_file),
        '"_record_hash":' || to_json(_record_hash)
    ) || '}' AS raw_record
FROM checked_transactions
