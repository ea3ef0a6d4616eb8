-- Days on which a user is five times busier than in the 30 before.
-- uses: silver_transactions
SELECT *
FROM (
    SELECT user_id, transaction_date, transaction_count,
        (
            SELECT count(*) FROM silver_transactions past
            WHERE past.user_id = today.user_id
                AND today.transaction_date - past.transaction_date BETWEEN 1 AND 30
        ) AS previous_30d_count,
        rejected_count, merchant_count
    FROM (
        SELECT user_id, transaction_date, count(*) AS transaction_count,
            count(*) FILTER (status = 'rechazado') AS rejected_count,
            count(DISTINCT merchant_id) AS merchant_count
        FROM silver_transactions
        GROUP BY ALL
        HAVING count(*) >= 5
    ) today
)
WHERE 6 * transaction_count >= previous_30d_count
