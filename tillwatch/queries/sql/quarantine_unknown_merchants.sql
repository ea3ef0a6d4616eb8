-- Accepted transactions at merchants that silver does not know.
-- uses: transactions_as_json, silver_merchants
SELECT transaction_id, 'transactions' AS source_name, 'unknown_merchant' AS rejection_reason,
    raw_record
FROM transactions_as_json
WHERE arrival_no = 1 AND rejection_reason IS NULL
    AND merchant_id NOT IN (SELECT merchant_id FROM silver_merchants)
