-- Each transaction's last valid arrival.
-- uses: checked_transactions
SELECT transaction_id, user_id, merchant_id, channel, transaction_type, amount, currency,
    transaction_date, status, reference_id,
    arg_min(status, arrival_no) OVER same_id AS first_status,
    count(*) OVER same_id AS valid_arrivals,
    landed_at AS last_landed_at
FROM checked_transactions
WHERE rejection_reason IS NULL
WINDOW same_id AS (PARTITION BY transaction_id)
QUALIFY arrival_no = max(arrival_no) OVER same_id
