-- Each day's transactions with a missing, rejected or later merchant or user.
-- uses: silver_transactions, silver_merchants, silver_users
SELECT transaction_date,
    count(*) AS transaction_count,
    count(*) FILTER (any_m.merchant_id IS NULL) AS merchant_missing,
    count(any_m.merchant_id) - count(m.merchant_id) AS merchant_rejected,
    count(*) FILTER (affiliation_date > transaction_date) AS before_affiliation,
    count(*) FILTER (any_u.user_id IS NULL) AS user_missing,
    count(any_u.user_id) - count(u.user_id) AS user_rejected,
    count(*) FILTER (registration_date > transaction_date) AS before_registration
FROM silver_transactions t
LEFT JOIN silver_merchants m ON m.merchant_id = t.merchant_id
LEFT JOIN (SELECT DISTINCT merchant_id FROM checked_merchants) any_m
    ON any_m.merchant_id = t.merchant_id
LEFT JOIN silver_users u ON u.user_id = t.user_id
LEFT JOIN (SELECT DISTINCT user_id FROM checked_users) any_u ON any_u.user_id = t.user_id
GROUP BY ALL
