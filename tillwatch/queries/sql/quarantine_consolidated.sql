-- The rejects of all feeds.
-- uses: quarantine_transactions, quarantine_merchants, quarantine_users
SELECT * FROM quarantine_transactions
UNION ALL
SELECT * FROM quarantine_merchants
UNION ALL
SELECT * FROM quarantine_users
