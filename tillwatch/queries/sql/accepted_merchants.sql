-- The valid first arrivals of the merchants, with when and where they landed.
-- uses: checked_merchants
SELECT * FROM checked_merchants WHERE arrival_no = 1 AND rejection_reason IS NULL
