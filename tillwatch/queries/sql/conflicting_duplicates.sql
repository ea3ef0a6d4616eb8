-- Ids with several versions. A value is wrapped in a list so that null counts as one.
-- uses: checked_transactions, checked_merchants, checked_users
SELECT 'transactions' AS source_name, transaction_id AS record_id, count(*) AS record_count,
    count(DISTINCT (
        transaction_id, user_id, merchant_id, channel, transaction_type, amount, currency,
        transaction_date, status, reference_id
    )) AS version_count,
    concat_ws(',',
        if(count(DISTINCT [user_id]) > 1, 'user_id', NULL),
        if(count(DISTINCT [merchant_id]) > 1, 'merchant_id', NULL),
        if(count(DISTINCT [channel]) > 1, 'channel', NULL),
        if(count(DISTINCT [transaction_type]) > 1, 'transaction_type', NULL),
        if(count(DISTINCT [amount]) > 1, 'amount', NULL),
        if(count(DISTINCT [currency]) > 1, 'currency', NULL),
        if(count(DISTINCT [transaction_date]) > 1, 'transaction_date', NULL),
        if(count(DISTINCT [status]) > 1, 'status', NULL),
        if(count(DISTINCT [reference_id]) > 1, 'reference_id', NULL)
    ) AS differing_fields
FROM checked_transactions
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING version_count > 1
UNION ALL
SELECT 'merchants' AS source_name, merchant_id AS record_id, count(*) AS record_count,
    count(DISTINCT (
        merchant_id, merchant_name, category, country, affiliation_date, status, risk_level
    )) AS version_count,
    concat_ws(',',
        if(count(DISTINCT [merchant_name]) > 1, 'merchant_name', NULL),
        if(count(DISTINCT [category]) > 1, 'category', NULL),
        if(count(DISTINCT [country]) > 1, 'country', NULL),
        if(count(DISTINCT [affiliation_date]) > 1, 'affiliation_date', NULL),
        if(count(DISTINCT [status]) > 1, 'status', NULL),
        if(count(DISTINCT [risk_level]) > 1, 'risk_level', NULL)
    ) AS differing_fields
FROM checked_merchants
WHERE merchant_id IS NOT NULL
GROUP BY merchant_id
HAVING version_count > 1
UNION ALL
SELECT 'users' AS source_name, user_id AS record_id, count(*) AS record_count,
    count(DISTINCT (
        user_id, full_name, document_id, email, phone, country, segment, registration_date
    )) AS version_count,
    concat_ws(',',
        if(count(DISTINCT [full_name]) > 1, 'full_name', NULL),
        if(count(DISTINCT [document_id]) > 1, 'document_id', NULL),
        if(count(DISTINCT [email]) > 1, 'email', NULL),
        if(count(DISTINCT [phone]) > 1, 'phone', NULL),
        if(count(DISTINCT [country]) > 1, 'country', NULL),
        if(count(DISTINCT [segment]) > 1, 'segment', NULL),
        if(count(DISTINCT [registration_date]) > 1, 'registration_date', NULL)
    ) AS differing_fields
FROM checked_users
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING version_count > 1
