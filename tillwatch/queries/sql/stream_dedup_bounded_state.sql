-- Valid transactions whose id had been quiet for over a week.
-- uses: checked_transactions
SELECT source_file, record_no, landed_at,
    transaction_id, user_id, merchant_id, channel, transaction_type, amount, currency,
    transaction_date, status, reference_id
FROM checked_transactions
QUALIFY rejection_reason IS NULL AND (
    lag(landed_at) OVER (PARTITION BY transaction_id ORDER BY arrival_no)
        >= landed_at - INTERVAL 168 HOURS
) IS NOT TRUE
