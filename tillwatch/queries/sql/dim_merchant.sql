-- The merchant dimension.
-- uses: silver_merchants
SELECT merchant_id, merchant_name, category, country, affiliation_date,
    status AS merchant_status, risk_level
FROM silver_merchants
