-- Daily rates per merchant country and category, channel and currency.
-- uses: grouped_transactions
SELECT transaction_date, country, category, channel, currency, transaction_count, reversal_count,
    rejected_count, total_amount, avg_amount, reversal_rate, rejected_rate
FROM grouped_transactions
WHERE grain = 'category'
