-- How late each landing day's transactions were.
-- uses: accepted_transactions
SELECT landed_at::DATE AS landing_date,
    count(*) AS transaction_count,
    count(*) FILTER (delay < 0) AS future_count,
    count(*) FILTER (delay IN (0, 1)) AS on_time_count,
    count(*) FILTER (delay > 1) AS late_count,
    count(DISTINCT transaction_date) FILTER (delay > 1) AS reopened_dates,
    max(delay)::INT AS max_delay_days
FROM (SELECT *, landed_at::DATE - transaction_date AS delay FROM accepted_transactions)
GROUP BY ALL
