-- The merchants with their fields cleaned.
-- uses: checked_merchants
SELECT source_file, record_no,
    merchant_id, merchant_name, category, country, affiliation_date, status, risk_level
FROM checked_merchants
