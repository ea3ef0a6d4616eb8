-- The valid first arrivals of the transactions, with when and where they landed.
-- uses: checked_transactions
SELECT * FROM checked_transactions WHERE arrival_no = 1 AND rejection_reason IS NULL
