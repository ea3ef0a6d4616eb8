-- The valid first arrivals of the users, with when and where they landed.
-- uses: checked_users
SELECT * FROM checked_users WHERE arrival_no = 1 AND rejection_reason IS NULL
