-- Streaming changes nothing about silver.
-- uses: silver_transactions
SELECT * FROM silver_transactions
